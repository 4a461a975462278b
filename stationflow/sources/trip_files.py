"""Readers for zipped or extracted trip CSV files, whose column order varies by file.

Spark's CSV reader applies one header to all files and cannot split a file that may contain quoted
line breaks. Here each task only splits its file into blocks of complete records. The blocks are
then repartitioned and parsed in the JVM, so one very large file does not cause a straggler task.
"""

import io
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    get,
    lit,
    lower,
    posexplode,
)

from stationflow.cluster import ensure_min_partitions
from stationflow.functions.text import parse_csv_record, parse_decimal, parse_integer
from stationflow.schemas import (
    TRIP_COLUMNS,
    TRIP_STATION_NAMES,
    TRIP_COORDINATES,
    TRIP_TIMES,
    MissingColumnsError,
)
from stationflow.sources.archives import resolve_file_system, flat_map, verified_members

BLOCK_CHARACTERS = 1 << 20
BLOCKS = """archive_id bigint, member string, header string, records_before bigint,
    records array<string>"""

# A quoted field must start with its quote; line breaks inside it do not end the record.
_RECORD = re.compile(r'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"?|")++')


def _read_record_batches(stream: BinaryIO, size: int) -> Iterator[list[str]]:
    """Yield the non-empty records of a UTF-8 stream in batches of about ``size`` characters."""
    with io.TextIOWrapper(
        stream, encoding="utf-8-sig", errors="replace", newline=""
    ) as reader:
        remainder, chunk = "", True
        while chunk:
            chunk = reader.read(max(size, len(remainder)))
            buffer = remainder + chunk
            matches = _RECORD.findall(buffer)
            remainder = (
                buffer[buffer.rindex(matches.pop()) :] if chunk and matches else ""
            )
            if records := [
                record.removesuffix("\r") for record in matches if record != "\r"
            ]:
                yield records


def _read_blocks(stream: BinaryIO, header_only: bool, size: int) -> Iterator[dict]:
    batches = _read_record_batches(stream, size)
    header, *first_batch = next(batches, [None])
    yield {
        "header": header,
        "records_before": 0,
        "records": [] if header_only else first_batch,
    }
    records_before = len(first_batch)
    for records in () if header_only else batches:
        yield {"header": header, "records_before": records_before, "records": records}
        records_before += len(records)


def archive_blocks(
    archives: DataFrame, header_only: bool = False, size: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Split the CSV members of all readable archives into ``BLOCKS`` without extracting to disk."""

    def split_archive(row: dict) -> Iterator[dict]:
        for member, stream in verified_members(row.pop("content")):
            if member.lower().endswith(".csv"):
                for block in _read_blocks(stream, header_only, size):
                    yield row | block | {"member": member}

    return flat_map(
        ensure_min_partitions(archives.select("archive_id", "content")),
        split_archive,
        BLOCKS,
    )


def file_blocks(
    manifest: DataFrame, header_only: bool = False, size: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Split the CSV files in a manifest (``archive_id``, ``member``, ``path``) into ``BLOCKS``."""

    def split_file(row: dict) -> Iterator[dict]:
        fs, path = resolve_file_system(row["path"])
        with fs.open_input_stream(path, compression=None) as stream:
            for block in _read_blocks(stream, header_only, size):
                yield row | block

    csv_files = manifest.filter(lower("member").endswith(".csv"))
    return flat_map(
        ensure_min_partitions(csv_files.select("archive_id", "member", "path")),
        split_file,
        BLOCKS,
    )


def _with_header_columns(blocks: DataFrame) -> DataFrame:
    """Add ``names`` (the parsed header) and ``missing`` (required columns not in the header)."""
    header_names = parse_csv_record(col("header"))
    required = lit(sorted(name.upper() for name in TRIP_COLUMNS))
    return blocks.withColumn("names", coalesce(header_names, array())).withColumn(
        "missing", array_except(required, "names")
    )


def header_audit(headers: DataFrame) -> DataFrame:
    """Validate header-only blocks and report any required columns missing from each file."""
    return _with_header_columns(headers).select(
        "archive_id",
        "member",
        F.size("names").alias("n_columns"),
        array_join("missing", ", ").alias("missing_columns"),
        (F.size("missing") == 0).alias("accepted"),
    )


def parse_trips(blocks: DataFrame) -> DataFrame:
    """Parse all records from files with the required columns. Malformed fields become null."""
    positions = {
        f"{name}_position": (array_position("names", name.upper()) - 1).cast("int")
        for name in TRIP_COLUMNS
    }
    return (
        _with_header_columns(blocks)
        .filter(F.size("missing") == 0)
        .withColumns(positions)
        .hint("rebalance")
        .select("*", posexplode("records").alias("position", "record"))
        .withColumn("fields", parse_csv_record(col("record")))
        .withColumns({name: get("fields", f"{name}_position") for name in TRIP_COLUMNS})
        .select(
            "archive_id",
            "member",
            (col("records_before") + col("position") + 1).alias("record_no"),
            *TRIP_STATION_NAMES,
            *[parse_integer(col(name)).alias(name) for name in TRIP_TIMES],
            *[parse_decimal(col(name)).alias(name) for name in TRIP_COORDINATES],
        )
    )


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all trip CSV files under ``path``, failing fast if any is missing a required column."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    manifest = files.select(
        lit(0).alias("archive_id"), col("path").alias("member"), "path"
    )
    audit = header_audit(file_blocks(manifest, header_only=True))
    if rejected := audit.filter(~col("accepted")).first():
        raise MissingColumnsError(
            f"{rejected.member} lacks required columns: {rejected.missing_columns}"
        )
    return parse_trips(file_blocks(manifest)).select(*TRIP_COLUMNS)
