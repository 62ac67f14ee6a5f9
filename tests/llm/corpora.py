"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paywarden.sources.tables import table_path

# The operators' internal and output column names, which may collide with input columns.
CONFLICTING_COLUMNS = "node score spans start end rule host hits row text_key fingerprint digest cell prompt own listed".split()


def create_df(
    spark, rows: list[tuple], schema: str, num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from `rows`, adding any CONFLICTING_COLUMNS not already in the schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit("clash")
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return (
        spark.createDataFrame(arrow_table, schema)
        .coalesce(num_partitions)
        .withColumns(extra_columns)
    )


def documents(spark, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string")


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(table_path(data_dir, table_name))
    return list(zip(*[arrow_table[column].to_pylist() for column in columns]))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows, key=lambda row: [(0,) if value is None else (1, value) for value in row]
    )


def words(rng: random.Random, num_words: int) -> list[str]:
    syllables = "ka lo mi ne su ta ré ño vi be or an".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    random_words = words(rng, num_words)
    return " ".join(
        f"{' '.join(random_words[start : start + 9]).capitalize()}."
        for start in range(0, num_words, 9)
    )
