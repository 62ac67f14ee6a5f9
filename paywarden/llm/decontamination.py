"""Detect benchmark contamination in training documents using the positional index."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.llm.frames import exclude_documents
from paywarden.llm.phrase_index import PhraseIndex


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-gram matches cover at least one word and `min_share` of its words."""

    window_words: int = 13
    slop: int = 0
    min_share: Fraction = Fraction(1, 20)


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return `doc_id`, `text_key`, `n_words`, `n_hit`, `item_ids` and `contaminated` for each indexed row.

    `n_hit` counts the words covered by any n-gram match from `benchmark` (`item_id`, `text`), and `item_ids` lists
    the matched items as sorted strings. Null and empty texts have no words in either input. Items with a null ID
    count towards `n_hit` but are not listed, and duplicate items count once. Documents with null or duplicate IDs
    are each evaluated on their own text. Other columns are ignored, and either input may be empty.
    """
    matches = index.search(benchmark, rule.window_words, rule.slop)
    hits = matches.groupBy("segment", "place").agg(
        _count_covered_words(
            F.sort_array(F.collect_set(F.struct("start", "end")))
        ).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    meets_threshold = (
        n_hit * rule.min_share.denominator
        >= F.col("n_words") * rule.min_share.numerator
    )
    documents_with_hits = index.documents().join(hits, ["segment", "place"], "left")
    return documents_with_hits.select(
        "doc_id",
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Filter out contaminated documents, preserving all columns."""
    return exclude_documents(
        documents,
        measure_contamination(PhraseIndex.build(documents), benchmark, rule).filter(
            "contaminated"
        ),
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def make_accumulator(word_count: Column, max_end: Column) -> Column:
        return F.struct(word_count.alias("words"), max_end.alias("reached"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reached"], span["end"])
        return make_accumulator(
            acc["words"] + max_end - F.greatest(acc["reached"], span["start"]), max_end
        )

    return F.aggregate(sorted_spans, make_accumulator(F.lit(0), F.lit(0)), merge_span)[
        "words"
    ]
