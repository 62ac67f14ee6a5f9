"""Round-trip tests for WARC archives. The pages and corrupt files are synthetic."""

import gzip
import random
from base64 import b32encode
from hashlib import sha1

import pytest

from paywarden.llm import plans
from paywarden.llm.warc import read_warc, restore_pages, write_warc
from paywarden.llm.warc_format import encode_record
from tests.llm.corpora import create_df, sort_rows, generate_prose, read_rows
from tests.support import collect_sorted_tuples

SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(page_id: int, payload: bytes, compressed: bool = False) -> bytes:
    raw_record = encode_record(
        page_id,
        "http://a.test/",
        payload,
        None,
        "2024-01-01T00:00:00Z",
        compressed=False,
    )
    # Compression level 0 stores bytes verbatim, so an archive nested in a payload stays visible in the raw file.
    return gzip.compress(raw_record, 0) if compressed else raw_record


@pytest.mark.parametrize("compressed", [False, True])
def test_round_trip_restores_pages_and_deduplicates_payloads(
    spark, tmp_path, compressed
):
    output_dir = f"{tmp_path}/with space"
    url = "http://a.test/?q=1"
    htmls = [
        "same",
        "same",
        None,
        "",
        "é\r\n\r\nWARC/1.1\r\n",
        generate_prose(random.Random(1), 60_000),
    ]
    rows = [(9 - index, url, html) for index, html in enumerate(htmls)]
    rows += [(8, url, "same"), (None, url, "same"), (None, url, "no id")]
    pages_df = create_df(
        spark, [*rows, (20, None, "a"), (21, "http://é\r\nWARC-Type: x", "b")], SCHEMA
    )
    assert (
        sum(
            count
            for (count,) in collect_sorted_tuples(
                write_warc(pages_df, output_dir, compressed), "records"
            )
        )
        == pages_df.count()
    )
    records_df = read_warc(spark, output_dir, range_bytes=150_000)
    escaped_rows = [
        (20, "about:blank", "a"),
        (21, "http://%C3%A9%0D%0AWARC-Type:%20x", "b"),
    ]
    assert collect_sorted_tuples(restore_pages(records_df)) == sort_rows(
        (*row[:2], row[2] or "") for row in rows + escaped_rows
    )
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert collect_sorted_tuples(
        revisits_df, "page_id", "refers_to", "payload_bytes"
    ) == [(None, 8, 4), (7, 6, 0), (9, 8, 4)]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_archives_nested_in_payloads_are_not_parsed_as_records(spark, tmp_path):
    for filename, compressed in (("a.warc", False), ("b.warc.gz", True)):
        nested_archive = b"".join(
            make_warc_record(100 + index, b"decoy", compressed) for index in range(5)
        )
        # With its trailing CRLFs removed, the last uncompressed nested record ends exactly where the next real one starts.
        payloads = [
            nested_archive,
            b"small",
            nested_archive[:-4],
            b"WARC/1.1\r\nContent-Length: 999999\r\n\r\n\x1f\x8b\x08",
            b"",
        ]
        (tmp_path / filename).write_bytes(
            b"".join(
                make_warc_record(*page, compressed) for page in enumerate(payloads)
            )
        )
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path), range_bytes=499), "page_id"
    ) == [(n // 2,) for n in range(10)]


def test_corrupt_records_raise_in_strict_mode_and_are_flagged_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(0, b"whole") + make_warc_record(1, b"cut off")[:-9]
    )
    (tmp_path / "junk.warc.gz").write_bytes(b"junk")
    with pytest.raises(Exception, match="has no WARC record at byte"):
        read_warc(spark, str(tmp_path)).count()
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path), strict=False), "record_type", "offset"
    ) == [
        ("response", 0),
        ("unreadable", 0),
        ("unreadable", len(make_warc_record(0, b"whole"))),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_warc(create_df(spark, [], SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_round_trip_plan_returns_every_page(spark, sample_dir):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(read_rows(sample_dir, "pages", "page_id", "html")):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if first_id_by_payload.setdefault(payload, page_id) != page_id
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert collect_sorted_tuples(plans.warc_round_trip(spark, sample_dir)) == expected
