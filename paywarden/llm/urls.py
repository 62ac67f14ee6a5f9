"""URL filtering with host rules and a weighted term blocklist, in a single pass with no shuffle."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.llm.frames import bind_once
from paywarden.llm.tasks import map_text_batches

ALLOW, BLOCK = "allow", "block"

# Terms used by adult, gambling and drug spam sites that rarely appear in legitimate URLs.
STRICT_TERMS = (
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)
# Ambiguous terms that also appear on legitimate sites, mapped to their weights.
SOFT_TERMS = {
    **dict.fromkeys(("adult", "escort", "nude", "sex", "webcam"), 1.0),
    **dict.fromkeys(("bet", "bets", "betting", "jackpot", "poker", "slots"), 1.0),
    **dict.fromkeys(("ads", "loans", "payday", "pills", "replica", "spam"), 1.0),
    **dict.fromkeys(
        ("bonus", "buy", "cheap", "click", "farm", "free", "hot", "track", "win"), 0.5
    ),
}

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HITS_TYPE = pa.struct(
    {"strict_hits": pa.int32(), "soft_hits": pa.int32(), "terms": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks URLs with any strict term, or `min_soft_terms` distinct soft terms totaling at least `min_soft_weight`."""

    strict: tuple[str, ...] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5

    def __post_init__(self) -> None:
        if any(not term or term != term.lower() for term in (*self.strict, *self.soft)):
            raise ValueError("terms must be in lower case and not empty")

    def hits(self, urls: list[bytes]) -> pa.Array:
        """Return the strict and soft hit counts and the distinct matched terms for each URL.

        URLs are percent-decoded and lowercased first. A term matches only with no letter on either side, so `sex`
        does not match `essex`.
        """
        automaton = self._automaton
        strict_terms = set(self.strict)
        rows = []
        for url in urls:
            text = f" {unquote(url).lower()} "
            matches = automaton.iter(text) if len(automaton) else ()
            terms = [
                term
                for end, term in matches
                if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
            ]
            strict_hits = sum(term in strict_terms for term in terms)
            rows.append((strict_hits, len(terms) - strict_hits, sorted(set(terms))))
        return pa.array(rows, _HITS_TYPE)

    def rejects(self, hits: Column) -> Column:
        """Return a boolean column that is true where `hits` meet the criteria for blocking the URL."""
        weights = _literal_map(self.soft, "double")
        total_weight = F.aggregate(
            hits["terms"],
            F.lit(0.0),
            lambda acc, term: acc + F.zeroifnull(weights[term]),
        )
        meets_soft_threshold = (F.size(hits["terms"]) >= self.min_soft_terms) & (
            total_weight >= self.min_soft_weight
        )
        return (hits["strict_hits"] > 0) | meets_soft_threshold

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self.strict, *self.soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    vocabulary: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Return the host, path, matching rule, verdict and blocklist hits for each row of `pages` (`page_id`, `url`).

    `rules` maps `host/path` to `allow` or `block`. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer host. If no rule
    matches, `vocabulary` determines the verdict. Each URL is tested against every rule, so rules are best suited to
    a short list of overrides.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Duplicate rows get the same
    verdict, null ids are passed through, other columns are ignored, and empty input returns an empty result.
    """
    if any(
        "/" not in rule[1:] or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError("a rule maps host/path to allow or block")
    url = F.coalesce("url", F.lit(""))
    hits = map_text_batches(
        vocabulary.hits,
        "url",
        "struct<strict_hits: int, soft_hits: int, terms: array<string>>",
    )
    parsed = pages.select(
        "page_id",
        F.translate(
            F.regexp_extract(url, _HOST_PATH_PATTERN, 1),
            ascii_uppercase,
            ascii_lowercase,
        ).alias("host"),
        F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
        hits.alias("hits"),
    )
    blocklist_verdict = F.when(vocabulary.rejects(F.col("hits")), BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce(
        _literal_map(rules, "string")[F.col("rule")], blocklist_verdict
    )
    with_rule = parsed.withColumn(
        "rule", _find_best_rule(rules, F.col("host"), F.col("path"))
    )
    return with_rule.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "hits.*"
    )


def _find_best_rule(rules: Mapping[str, str], host: Column, path: Column) -> Column:
    ranked_rules = sorted(rules, key=lambda rule: (-len(rule), -rule.index("/")))
    entries = [
        (rule, f".{rule[: rule.index('/')].lower()}", rule[rule.index("/") :])
        for rule in ranked_rules
    ]
    rule_table = F.lit([list(entry) for entry in entries]).cast("array<array<string>>")

    def find_matching_rules(dotted_host: Column) -> Column:
        return F.filter(
            rule_table,
            lambda entry: dotted_host.endswith(entry[1]) & path.startswith(entry[2]),
        )

    return F.get(bind_once(F.concat(F.lit("."), host), find_matching_rules), 0)[0]


def _literal_map(mapping: Mapping, value_type: str) -> Column:
    return F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    ).cast(f"map<string, {value_type}>")
