"""Write pages to WARC archives and read archives by byte range without an index.

A task that starts mid-file cannot rely on magic bytes to find record boundaries, since a payload may contain
those bytes or embed an entire archive. Each task therefore lists the candidate offsets in its range along with
their successor offsets. Only candidates reachable from the start of the file are real records. Pointer jumping
finds them in a logarithmic number of steps: locally within each range, and with joins across ranges.

Tasks open files through Arrow, so a folder must be a shared path or a file://, hdfs://, s3a:// or gs:// URI.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.llm import warc_format
from paywarden.llm.frames import checkpoint_to_parquet
from paywarden.llm.tasks import (
    ColumnBatch,
    map_partitions,
    slice_batches,
    to_utf8_bytes,
)
from paywarden.operators.skew import skew_aware_join
from paywarden.session import available_cores
from paywarden.sources import files

RANGE_BYTES = 4 * 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024
RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, url string, page_id bigint, "
    "refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
)
_CANDIDATE_SCHEMA = "file string, size bigint, range bigint, offsets array<bigint>, successors array<bigint>, exits array<bigint>"


def write_warc(
    pages: DataFrame, folder: str, compressed: bool = True, date: datetime | None = None
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) and return the `records` count per `file`.

    Payloads are deduplicated: the page with the smallest ID is written as a response record and its duplicates
    as revisit records. Rows tied on that ID are all responses, and null IDs sort last. Null HTML becomes an empty
    payload, a null URL becomes `about:blank`, other columns are ignored, and empty input produces no files.

    `folder` must not already contain archives. Each task writes to a hidden temporary file and renames it on
    completion, so a retry overwrites the earlier output.
    """
    spark = pages.sparkSession
    if files.glob_paths(spark, f"{folder}/*.warc*"):
        raise FileExistsError(f"{folder} already holds archives")
    files.make_dir(spark, folder)
    df = pages.select(
        "page_id", "url", to_utf8_bytes("html").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    digest_stats = df.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("pages")
    )
    df = skew_aware_join(
        df, digest_stats.filter(F.col("pages") > 1).drop("pages"), ["digest"], "left"
    )
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, files.qualify_path(spark, folder), timestamp, compressed
    )
    records = df.select("page_id", "url", "payload", refers_to.alias("refers_to"))
    return checkpoint_to_parquet(
        map_partitions(records, write_partition, "file string, records bigint")
    )


def read_warc(
    spark: SparkSession,
    folder: str,
    range_bytes: int = RANGE_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files in `folder` into a DataFrame with RECORD_SCHEMA.

    The job fails if a file's record chain breaks before EOF. If `strict` is False, the records before the break
    are returned instead, along with an `unreadable` row at that offset.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    archives = listing.filter(F.col("length") > 0).select(
        F.col("path").alias("file"), F.col("length").alias("size")
    )
    total_bytes, max_file_bytes = archives.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
    ).first()
    num_partitions = max(available_cores(spark), total_bytes // TASK_BYTES)
    ranges = archives.withColumn(
        "range",
        F.explode(F.sequence(F.lit(0), F.expr(f"(size - 1) div {range_bytes}"))),
    )
    scan = partial(_scan_candidate_offsets, range_bytes)
    candidates = checkpoint_to_parquet(
        map_partitions(
            ranges.repartition(num_partitions, "file", "range"), scan, _CANDIDATE_SCHEMA
        )
    )
    entry_offsets = _find_entry_offsets(
        candidates, hops=max(max_file_bytes - 1, 0) // range_bytes
    )
    reachable_ranges = candidates.join(
        entry_offsets.withColumn("range", F.expr(f"offset div {range_bytes}")),
        ["file", "range"],
    )
    splits = reachable_ranges.drop("exits").repartition(
        num_partitions, "file", "offset"
    )
    return map_partitions(
        splits, partial(_read_ranges, range_bytes, strict), RECORD_SCHEMA
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `html` for each response and revisit. Unmatched revisits have null `html`."""
    html_col = F.col("payload").cast("string").alias("html")
    responses = records.filter(F.col("record_type") == "response").select(
        "page_id", "url", "payload_digest", html_col
    )
    revisits = records.filter(F.col("record_type") == "revisit").select(
        "page_id", "url", "payload_digest"
    )
    referenced = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "semi"
    )
    restored = skew_aware_join(
        revisits,
        referenced.select("payload_digest", "html").distinct(),
        ["payload_digest"],
        "left",
    )
    return responses.unionByName(restored).drop("payload_digest")


def _find_entry_offsets(candidates: DataFrame, hops: int) -> DataFrame:
    """Find the `offset` of the first real record in each range, given at most `hops` jumps between ranges."""
    reachable = candidates.filter(F.col("range") == 0).select(
        "file", F.col("range").alias("offset")
    )
    jumps = candidates.select("file", F.inline(F.arrays_zip("offsets", "exits"))).toDF(
        "file", "offset", "target"
    )
    jumps = jumps.filter(F.col("target").isNotNull())
    # Only the file start or a jump target can be an entry offset, which leaves about one candidate per range.
    jumps = jumps.join(
        reachable.union(jumps.select("file", "target")).distinct(),
        ["file", "offset"],
        "semi",
    )
    for _ in range(hops.bit_length()):
        jumps = checkpoint_to_parquet(jumps)
        reachable = checkpoint_to_parquet(
            reachable.union(
                jumps.join(reachable, ["file", "offset"]).select("file", "target")
            )
        )
        two_hop_jumps = jumps.join(
            jumps.toDF("file", "target", "further"), ["file", "target"]
        )
        jumps = two_hop_jumps.select("file", "offset", F.col("further").alias("target"))
    return reachable


def _write_file(
    folder: str, date: str, compressed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    chunks = slice_batches(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, base_path = _resolve_filesystem(folder)
    filename = (
        f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compressed else ''}"
    )
    temp_path = f"{base_path}/_attempt-{uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(temp_path, compression=None) as file:
        for chunk in chain([first_chunk], chunks):
            pages = zip(*[column.to_pylist() for column in chunk.columns])
            file.write(
                b"".join(
                    warc_format.encode_record(*page, date, compressed) for page in pages
                )
            )
            record_count += len(chunk)
    fs.move(temp_path, f"{base_path}/{filename}")
    yield [f"{folder}/{filename}"], [record_count]


def _scan_candidate_offsets(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield each range's candidate offsets, their successors, and the offset, if any, where each chain exits it."""
    for path, file_size, range_index in _iter_rows(batches, "file", "size", "range"):
        compressed, start, candidates = (
            path.endswith(".gz"),
            range_index * range_bytes,
            [],
        )
        magic = warc_format.GZIP_MAGIC if compressed else warc_format.PLAIN_MAGIC
        with _open_buffered(path) as file:
            file.seek(start)
            data, pos = file.read(range_bytes + len(magic) - 1), -1
            while (pos := data.find(magic, pos + 1)) >= 0:
                if (
                    next_offset := warc_format.find_next_record_offset(
                        file, start + pos, file_size, compressed
                    )
                ) is not None:
                    candidates.append((start + pos, next_offset))
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        tail_indices = _successor_indices(offsets, successors)
        for _ in range(len(offsets).bit_length()):
            tail_indices = tail_indices[tail_indices]
        exit_offsets = [
            end if start + range_bytes <= end < file_size else None
            for end in successors[tail_indices].tolist()
        ]
        yield [path], [file_size], [range_index], [offsets.tolist()], [
            successors.tolist()
        ], [exit_offsets]


def _read_ranges(
    range_bytes: int, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for path, file_size, range_index, entry_offset, *offset_lists in _iter_rows(
        batches, "file", "size", "range", "offset", "offsets", "successors"
    ):
        offsets, successors = np.array(offset_lists, np.int64)
        reachable = offsets == entry_offset
        pointers = _successor_indices(offsets, successors)
        for _ in range(len(offsets).bit_length()):
            reachable[pointers[reachable]] = True
            pointers = pointers[pointers]
        rows, end = [], entry_offset
        with _open_buffered(path) as file:
            file.seek(entry_offset)
            for offset, end in zip(
                offsets[reachable].tolist(), successors[reachable].tolist()
            ):
                records = warc_format.decode_records(
                    file.read(end - offset), path.endswith(".gz")
                )
                rows += [(path, offset, *record) for record in records]
        if end < min(file_size, (range_index + 1) * range_bytes):
            if strict:
                raise ValueError(f"{path} has no WARC record at byte {end}")
            rows.append(
                (
                    path,
                    end,
                    "unreadable",
                    *[None] * (len(warc_format.WarcRecord._fields) - 1),
                )
            )
        yield list(zip(*rows))


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index in `offsets` of each candidate's successor, or its own index at the end of a chain."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _iter_rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield tuple(batch[name][row_index].as_py() for name in columns)


def _open_buffered(path: str) -> BufferedReader:
    fs, fs_path = _resolve_filesystem(path)
    return BufferedReader(fs.open_input_file(fs_path), 1024 * 1024)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), f"/{rest.lstrip('/')}"
    host, _, path = rest.removeprefix("//").partition("/")
    fs, root = FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
    return fs, f"{root.rstrip('/')}/{path}"
