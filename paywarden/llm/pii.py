"""Detect and redact PII using only built-in Spark functions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words raise
or lower their score. Patterns are written to handle long runs of letters or digits in linear time without recursion.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.llm.frames import bind_once

MIN_SCORE = 0.5
CONTEXT_CHARS, CONTEXT_WEIGHT = 32, 0.3
# Positive and negative context words for each PII kind. Key order determines the reporting order.
CONTEXT_WORDS = {
    "email": ("e-?mail|contact|write|reply", "noreply|placeholder"),
    "ip": ("ip|address|host|server|client|login", "version|release|build|section"),
    "card": (
        "card|visa|mastercard|amex|credit|debit",
        "isbn|order|serial|tracking|imei",
    ),
    "phone": ("phone|tel|telephone|call|mobile|fax", "order|serial|invoice"),
    "iban": ("iban|account|bank|transfer", "serial|tracking"),
    "ssn": ("ssn|social security|taxpayer", "order|part|serial"),
}
# Countries whose IBANs end in a full four-character group, keyed by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}
_SCAN_BLOCK_SIZE = 128


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def passes_luhn(match: Column) -> Column:
    """Return whether the digits in `match` have a valid Luhn (mod 10) checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_value)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(match: Column) -> Column:
    """Return whether an IBAN equals 1 mod 97 after moving its first four characters to the end (A-Z as 10-35)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one PII `kind`. `base` spans are reported regardless of context; others need MIN_SCORE.

    Texts that do not contain the substring `needs` are skipped.
    """

    kind: str
    pattern: str
    score: float
    validator: Callable[[Column], Column] | None = None
    base: bool = False
    needs: str = ""


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])"


def _iban_pattern() -> str:
    """Build the IBAN regex.

    A short final group marks the end of an IBAN. After a full group, the country's IBAN length is needed to avoid
    matching trailing text such as `BIC` or `2024` as another group.
    """
    country_patterns = [
        rf"(?:{codes})..(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        for length, codes in IBAN_COUNTRIES.items()
    ]
    unspaced = r"[A-Z0-9]{15,34}"
    grouped = r".{4}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return _with_word_boundaries(
        rf"(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*country_patterns, unspaced, grouped])})"
    )


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        base=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.6,
        _has_valid_octets,
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        0.8,
        lambda match: _digit_count_validator(16, 19)(match) & passes_luhn(match),
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _digit_count_validator(8, 15),
        base=True,
        needs="+",
    ),
    # Match common card and phone formats even when they appear next to other digits.
    Recognizer(
        "card",
        _with_word_boundaries(r"[0-9]{16}|(?<![0-9]-)[2-6][0-9]{3}(?:[ -][0-9]{4}){3}"),
        0.6,
        passes_luhn,
    ),
    Recognizer(
        "phone",
        r"(?:\+[0-9]{1,3} )?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])",
        0.6,
        needs="(",
    ),
    Recognizer("iban", _iban_pattern(), 0.8, passes_mod_97),
    # These formats are prone to false positives, so they require a positive context word.
    Recognizer(
        "card",
        _with_word_boundaries(r"[0-9]{13,15}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"),
        0.3,
        passes_luhn,
    ),
    Recognizer(
        "phone", _with_word_boundaries(r"[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}"), 0.3
    ),
    Recognizer(
        "ssn",
        _with_word_boundaries(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
        0.3,
        needs="-",
    ),
)


def detect_pii_spans(
    text: Column | str, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> Column:
    """Return the PII spans (`kind`, `start`, `end`, `score`, `base`) in a text, ordered by kind and then start.

    Positions are zero-based code point offsets and `end` is exclusive. Each recognizer takes the leftmost
    non-overlapping matches, and substrings of a match that fails validation are not retried. Spans from different
    recognizers may overlap, but duplicates are removed. Null or empty text returns an empty array.
    """

    def find_spans(bound_text: Column) -> Column:
        candidates = F.array(
            *[
                _find_candidate_matches(bound_text, recognizer)
                for recognizer in recognizers
            ]
        )
        return bind_once(
            F.sort_array(
                F.flatten(
                    F.transform(F.array_compact(candidates), _candidates_to_spans)
                )
            ),
            _deduplicate_spans,
        )

    # Prefilter: every PII kind contains a digit or an at sign, and most prose has neither.
    return F.coalesce(
        bind_once(
            text,
            lambda bound_text: F.when(
                bound_text.rlike("[0-9@]"), find_spans(bound_text)
            ),
        ),
        F.array(),
    )


def find_pii(documents_df: DataFrame) -> DataFrame:
    """Return only `doc_id` and `spans` (see `detect_pii_spans`) for each row. Null and duplicate ids are allowed."""
    return documents_df.select("doc_id", _cached_spans_expr().alias("spans"))


def redact_pii(documents_df: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder with the kind of the first. Other columns and texts without
    PII, including nulls, are unchanged.
    """
    text = F.col("text")
    masked = bind_once(
        _cached_spans_expr(),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)),
    )
    return documents_df.withColumn("text", F.coalesce(masked, text))


@cache
def _cached_spans_expr() -> Column:
    """Return the PII detection expression for `text`, cached because building it takes thousands of calls."""
    return detect_pii_spans("text")


def _find_candidate_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return each match's length, preceding gap length and score (null if invalid), or null if nothing matches."""
    positive_pattern, negative_pattern = (
        rf"(?i)\b(?:{words})\b" for words in CONTEXT_WORDS[recognizer.kind]
    )

    def score_matches(matches: Column, gaps: Column) -> Column:
        def score_match(match: Column, index: Column) -> Column:
            before, after = gaps[index], gaps[index + 1]
            context = F.concat_ws(
                " ",
                F.right(before, F.lit(CONTEXT_CHARS)),
                F.left(after, F.lit(CONTEXT_CHARS)),
            )
            context_score = context.rlike(positive_pattern).cast("int") - context.rlike(
                negative_pattern
            ).cast("int")
            score = F.round(
                F.least(recognizer.score + CONTEXT_WEIGHT * context_score, F.lit(1.0)),
                2,
            )
            validated_score = (
                F.when(recognizer.validator(match), score)
                if recognizer.validator
                else score
            )
            return F.struct(
                F.length(before).alias("gap"),
                F.length(match).alias("length"),
                validated_score.alias("score"),
            )

        rank = F.lit(list(CONTEXT_WORDS).index(recognizer.kind)).alias("rank")
        return F.struct(
            rank,
            F.lit(recognizer.base).alias("base"),
            F.transform(matches, score_match).alias("matches"),
        )

    def split_and_score(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            bind_once(
                F.split(text, recognizer.pattern),
                lambda gaps: score_matches(matches, gaps),
            ),
        )

    candidates = bind_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), split_and_score
    )
    return F.when(text.contains(recognizer.needs), candidates)


def _candidates_to_spans(proposals: Column) -> Column:
    matches = proposals["matches"]
    is_base = proposals["base"]
    ends = _prefix_scan(
        F.transform(matches, lambda match: match["gap"] + match["length"]),
        lambda a, b: a + b,
    )

    def build_span(end: Column, index: Column) -> Column:
        start = end - matches[index]["length"]
        score = matches[index]["score"]
        rank = proposals["rank"].alias("rank")
        return F.struct(
            rank,
            start.alias("start"),
            end.alias("end"),
            (~is_base).alias("added"),
            score.alias("score"),
        )

    return F.filter(
        F.transform(ends, build_span),
        lambda span: span["score"] >= F.when(is_base, -1).otherwise(MIN_SCORE),
    )


def _deduplicate_spans(ordered: Column) -> Column:
    def is_first_occurrence(span: Column, index: Column) -> Column:
        previous = F.get(ordered, index - 1)
        return ~span.dropFields("added", "score").eqNullSafe(
            previous.dropFields("added", "score")
        )

    def to_output_span(span: Column) -> Column:
        kind = F.lit(list(CONTEXT_WORDS))[span["rank"]].alias("kind")
        fields = [span[name].alias(name) for name in ("start", "end", "score")]
        return F.struct(kind, *fields, (~span["added"]).alias("base"))

    return F.transform(F.filter(ordered, is_first_occurrence), to_output_span)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slicing uses UTF-32 for constant-time offsets; UTF-8 would rescan the text."""

    def build_masked_text(
        utf32_bytes: Column, ordered: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            with_bom = F.concat(
                F.lit(BOM_UTF32_BE),
                F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def mask_span(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), mask),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(ordered, mask_span), ""), tail)

    def mask_sorted_spans(utf32_bytes: Column, ordered: Column) -> Column:
        return bind_once(
            _prefix_scan(ordered["end"], F.greatest),
            lambda max_ends: build_masked_text(utf32_bytes, ordered, max_ends),
        )

    sorted_spans = F.array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )
    return bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: bind_once(
            sorted_spans, lambda ordered: mask_sorted_spans(utf32_bytes, ordered)
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative values. Scans in blocks because each append copies the array."""

    def scan(elements: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(elements, F.array(F.lit(0)), accumulate)

    def scan_blocks(bound_values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(bound_values), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts,
            lambda start: F.slice(
                scan(F.slice(bound_values, start, _SCAN_BLOCK_SIZE)),
                2,
                _SCAN_BLOCK_SIZE,
            ),
        )

    def merge_blocks(scanned_blocks: Column) -> Column:
        def apply_prefixes(prefixes: Column) -> Column:
            return F.transform(
                scanned_blocks,
                lambda block, index: F.transform(
                    block, lambda value: combine(prefixes[index], value)
                ),
            )

        return F.flatten(
            bind_once(
                scan(
                    F.transform(scanned_blocks, lambda block: F.element_at(block, -1))
                ),
                apply_prefixes,
            )
        )

    return bind_once(bind_once(values, scan_blocks), merge_blocks)
