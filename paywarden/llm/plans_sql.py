"""DuckDB reference queries for the `plans` that are easy to express in SQL. Suitable for small tables only."""

from string import ascii_lowercase, ascii_uppercase

from paywarden.llm.plans import URL_RULES
from paywarden.llm.urls import SOFT_TERMS, STRICT_TERMS

# Omits the hit count columns.
URL_VERDICTS_SQL = rf"""
WITH rules(rule, verdict) AS (VALUES {", ".join(map(str, URL_RULES.items()))}),
soft(term, weight) AS (VALUES {", ".join(map(str, SOFT_TERMS.items()))}),
parsed AS (
    SELECT page_id, regexp_extract_all(lower(url_decode(url)), '\pL+') AS words,
        translate(regexp_extract(url, '://([^/?#]*)', 1), '{ascii_uppercase}', '{ascii_lowercase}') AS host,
        regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
    FROM (SELECT page_id, coalesce(url, '') AS url FROM pages)),
ruled AS (
    SELECT *, (SELECT arg_max(rule, length(rule)) FROM rules
        WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1))
            AND starts_with(path, rule[instr(rule, '/'):])) AS rule
    FROM parsed)
SELECT page_id, host, path, rule, coalesce(verdict, CASE WHEN list_has_any(words, {list(STRICT_TERMS)})
    OR (SELECT count(*) >= 2 AND sum(weight) >= 1.5 FROM soft WHERE list_contains(words, term))
    THEN 'block' ELSE 'allow' END) AS verdict
FROM ruled LEFT JOIN rules USING (rule)
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN md5(string_agg(word, ' ') OVER ahead) END AS content
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
repeats AS (SELECT *, content IS NOT NULL AND min(doc_id) OVER (PARTITION BY content) < doc_id AS seen FROM windows),
marked AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS lost FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (lost) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT lost), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
