"""End-to-end tests for the corpus pipeline. The texts and email address are synthetic."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from paywarden.sources.tables import table_path
from tests.llm.corpora import documents, create_df, generate_prose, words
from tests.support import collect_sorted_tuples


def write_tables(spark, data_dir, rows, labels, items) -> None:
    documents(spark, rows).withColumn("n_chars", F.length("text")).write.parquet(
        table_path(data_dir, "documents")
    )
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        table_path(data_dir, "labels")
    )
    create_df(spark, items, "item_id bigint, text string").write.parquet(
        table_path(data_dir, "benchmark")
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(4)
    clean_rows = [
        (doc_id, generate_prose(rng, rng.randint(50, 600))) for doc_id in range(150)
    ]
    question = generate_prose(rng, 30)
    junk_rows = [
        (doc_id, rng.choice([" | ", "!! "]).join(words(rng, 90)))
        for doc_id in range(200, 240)
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in clean_rows + junk_rows]
    edge_case_rows = [
        (300, None),
        (301, ""),
        clean_rows[0],
        (302, clean_rows[1][1]),
        (303, f"{generate_prose(rng, 99)} {question}"),
    ]
    edge_case_rows += [
        (304, f"{generate_prose(rng, 200)} ann@mail.test"),
        (None, generate_prose(rng, 200)),
        (305, generate_prose(rng, 30_000)),
    ]
    write_tables(
        spark,
        tmp_path,
        clean_rows + junk_rows + edge_case_rows,
        labels,
        [(1, question), (None, None)],
    )
    docs_df = spark.read.parquet(table_path(tmp_path, "documents"))
    expected_dtypes = docs_df.dtypes
    expected_ids = [doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")]
    dropped_ids_by_stage = [[*range(200, 240), 300, 301], [0, 302], [303], []]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert (
            docs_df.dtypes,
            [doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")],
        ) == (expected_dtypes, expected_ids)
    ((text, n_chars),) = collect_sorted_tuples(
        docs_df.filter("doc_id = 304"), "text", "n_chars"
    )
    assert text.endswith(" [EMAIL]") and n_chars == len(text)
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0"), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_empty_tables_produce_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
