"""Tests for URL host rules and the weighted term blocklist. All URLs are synthetic."""

import duckdb
import pytest

from paywarden.llm import plans, plans_sql
from paywarden.llm.urls import TermBlocklist, classify_urls
from paywarden.sources.tables import table_path
from tests.llm.corpora import create_df
from tests.support import assert_same_rows, collect_sorted_tuples

SCHEMA = "page_id bigint, url string"


def evaluate_urls(spark, urls, columns, rules=plans.URL_RULES, **options):
    result_df = classify_urls(
        create_df(spark, list(enumerate(urls)), SCHEMA), rules, **options
    )
    return {
        url: row[1:]
        for url, row in zip(urls, collect_sorted_tuples(result_df, "page_id", *columns))
    }


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/casino?q#f": (
            "a.example.net",
            "/en/casino",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.com/de/x://y": (
            "example.com",
            "/de/x://y",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "://org/fr/\nporn": ("org", "/fr/\nporn", "org/fr/", "allow"),
        "http://É.planet/": ("É.planet", "/", None, "allow"),
        "example.net/casino": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        evaluate_urls(spark, list(expected), ["host", "path", "rule", "verdict"])
        == expected
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://CASINO24.test/": (1, 0, "block"),
        "http://a.test/%70orn": (1, 0, "block"),
        "http://essex.test/specialist/alphabets": (0, 0, "allow"),
        "http://a.test/poker/poker/poker": (0, 3, "allow"),
        "http://free-bets.test/": (0, 2, "block"),
        "http://a.test/buy-cheap": (0, 2, "allow"),
        "http://a.test/" + "a/" * 500_000 + "xxx": (1, 0, "block"),
    }
    assert (
        evaluate_urls(
            spark, list(expected), ["strict_hits", "soft_hits", "verdict"], rules={}
        )
        == expected
    )


def test_empty_blocklist_blocks_nothing(spark):
    assert evaluate_urls(
        spark, ["casino"], ["verdict"], vocabulary=TermBlocklist((), {})
    ) == {"casino": ("allow",)}


def test_returns_one_row_per_input_row(spark):
    rows = [(1, "xxx"), (1, "xxx"), (None, None)]
    assert collect_sorted_tuples(
        classify_urls(create_df(spark, rows, SCHEMA), {}), "page_id", "verdict"
    ) == [(None, "allow"), (1, "block"), (1, "block")]
    assert classify_urls(create_df(spark, [], SCHEMA), plans.URL_RULES).isEmpty()


def test_malformed_rule_raises(spark):
    with pytest.raises(ValueError, match="host/path"):
        classify_urls(create_df(spark, [], SCHEMA), {"example.net": "block"})


def test_plan_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "pages")).create_view("pages")
        expected = connection.sql(plans_sql.URL_VERDICTS_SQL).to_arrow_table()
    assert_same_rows(
        plans.url_verdicts(spark, sample_dir).select(*expected.column_names), expected
    )
