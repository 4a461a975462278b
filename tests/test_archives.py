"""Tests for ZIP archive ingestion. Corrupt archives, unsafe paths and malformed fields are synthetic."""

import csv
import hashlib
import io
import zipfile
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from stationflow.operators.trips import count_demand, demand_events
from stationflow.plans import ingestion
from stationflow.schemas import TRIP_COLUMNS, MissingColumnsError
from stationflow.sources import trip_files
from stationflow.sources.archives import INFLATED_BYTES
from tests.helpers import sorted_rows
from tests.made_up import TRIP_HEADER, make_archive, table

RECORD = "A,B,1717250400000,1717250700000,45.5,-73.5,45.6,-73.6"


def make_corrupt_archive(archive_id):
    """Build an archive whose first member is valid and whose second fails its checksum."""
    row = make_archive(
        archive_id, [("good.csv", f"{TRIP_HEADER}\n{RECORD}"), ("bad.csv", "payload")]
    )
    return row | {"content": row["content"].replace(b"payload", b"PAYLOAD")}


def reference_trip_scan(archives: list[dict]) -> list[tuple]:
    def try_cast(field_type, text):
        try:
            value = field_type(text) if text else None
        except ValueError:
            return None
        return (
            value
            if field_type is str or (value is not None and -(2**63) <= value < 2**63)
            else None
        )

    trips = []
    field_types = [str] * 2 + [int] * 2 + [float] * 4
    for row in archives:
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(row["content"] or b""))
            members = {
                info.filename: zip_file.read(info) for info in zip_file.infolist()
            }
        except zipfile.BadZipFile:
            continue
        for member, data in members.items():
            text = io.StringIO(data.decode("utf-8-sig", "replace"), newline="")
            header, *records = [record for record in csv.reader(text) if record] or [[]]
            if member.lower().endswith(".csv") and set(TRIP_HEADER.split(",")) <= set(
                header
            ):
                for record_number, record in enumerate(records, start=1):
                    fields = dict(enumerate(record))
                    raw_values = [
                        fields.get(header.index(name.upper())) for name in TRIP_COLUMNS
                    ]
                    trips.append(
                        (
                            row["archive_id"],
                            member,
                            record_number,
                            *map(try_cast, field_types, raw_values),
                        )
                    )
    return sorted(trips)


@pytest.mark.parametrize("inflated_bytes", [0, INFLATED_BYTES])
def test_header_audit_reports_missing_columns(spark, monkeypatch, inflated_bytes):
    monkeypatch.setattr("stationflow.sources.archives.INFLATED_BYTES", inflated_bytes)
    members = [
        ("empty.csv", ""),
        ("late.CSV", f'\ufeff\r\n\n"EXTRA, QUOTED",{TRIP_HEADER},\r\n'),
        (
            "near.csv",
            TRIP_HEADER.replace("STARTTIMEMS", "starttimems").replace("ENDT", " ENDT"),
        ),
        ("notes.txt", TRIP_HEADER),
    ]
    archives_df = table(
        spark, "trip_archives", [make_archive(1, members), make_corrupt_archive(2)]
    )
    audit_df = trip_files.header_audit(
        trip_files.archive_blocks(archives_df, header_only=True)
    )
    assert sorted_rows(audit_df) == [
        (1, "empty.csv", 0, ", ".join(sorted(TRIP_HEADER.split(","))), False),
        (1, "late.CSV", 10, "", True),
        (1, "near.csv", 8, "ENDTIMEMS, STARTTIMEMS", False),
    ]


@pytest.mark.parametrize("block_size", [1, 37, trip_files.BLOCK_CHARACTERS])
def test_edge_case_records_parse_identically_across_block_sizes(spark, block_size):
    records = [
        '"A, ""x""\r\n\r\ny", B ,+5,-7,1e2,.5,"3",4.,surplus',
        '"",,9223372036854775808,1.0,"45,5",nan,inf,1.5f',
        "",
        '5" nail,"""",n/a',
        " ",
        RECORD,
        RECORD,
    ]
    reversed_header = ",".join(TRIP_HEADER.split(",")[::-1])
    members = [
        ("lf.csv", "\n".join([TRIP_HEADER, *records])),
        ("crlf.csv", "\r\n".join([f"\ufeff{TRIP_HEADER},STARTTIMEMS", *records, ""])),
        (
            "turned.csv",
            f"{reversed_header}\n1,2,3,4,5,6,".encode() + b"\xff,caf\xc3\xa9\n",
        ),
        ("refused.csv", f"A,B\n{RECORD}"),
    ]
    rows = [make_archive(1, members), make_corrupt_archive(2)]
    blocks_df = trip_files.archive_blocks(
        table(spark, "trip_archives", rows), size=block_size
    )
    assert sorted_rows(trip_files.parse_trips(blocks_df)) == reference_trip_scan(rows)


def test_sample_archive_scan_matches_csv_module_and_ingested_demand(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/trip_archives.parquet").to_pylist()
    trips_df = ingestion.archive_trip_scan(spark, sample_dir)
    assert sorted_rows(trips_df) == reference_trip_scan(rows) != []
    demand_df = ingestion.ingest_trip_archives(spark, sample_dir)
    assert (
        sorted_rows(demand_df)
        == sorted_rows(count_demand(demand_events(trips_df)))
        != []
    )


def test_sample_archive_manifest_and_audit_match_zipfile_module(spark, sample_dir):
    contents = {}
    for row in pq.read_table(f"{sample_dir}/trip_archives.parquet").to_pylist():
        with suppress(zipfile.BadZipFile):
            zip_file = zipfile.ZipFile(io.BytesIO(row["content"] or b""))
            names = [name for name in zip_file.namelist() if not name.endswith("/")]
            contents |= {
                (row["archive_id"], name): zip_file.read(name) for name in names
            }
    extracted_df = ingestion.extract_trip_archives(spark, sample_dir).filter(
        "status = 'extracted'"
    )
    assert sorted_rows(
        extracted_df.select("archive_id", "member", "n_bytes", "sha256")
    ) == sorted(
        (*key, len(data), hashlib.sha256(data).hexdigest())
        for key, data in contents.items()
    )
    headers = {
        key: next(csv.reader(io.StringIO(data.decode("utf-8-sig"))), [])
        for key, data in contents.items()
        if key[1].lower().endswith(".csv")
    }
    audit_df = ingestion.archive_schema_audit(spark, sample_dir).drop("missing_columns")
    required = set(TRIP_HEADER.split(","))
    expected = sorted(
        (*key, len(names), required <= set(names)) for key, names in headers.items()
    )
    assert sorted_rows(audit_df) == expected != []


def test_plain_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    input_dir = tmp_path / "données 2024"
    input_dir.mkdir()
    reversed_csv = "\n".join(
        ",".join(line.split(",")[::-1]) for line in (TRIP_HEADER, RECORD)
    )
    (input_dir / "a 100%.csv").write_text(f"{TRIP_HEADER}\n{RECORD}")
    (input_dir / "b.csv").write_text(reversed_csv)
    first, second = sorted_rows(trip_files.read_trip_csv(spark, str(tmp_path)))
    assert (
        first
        == second
        == ("A", "B", 1717250400000, 1717250700000, 45.5, -73.5, 45.6, -73.6)
    )

    (input_dir / "c.csv").write_text(TRIP_HEADER.replace("ENDTIMEMS", "END"))
    with pytest.raises(
        MissingColumnsError, match=r"c\.csv lacks required columns: ENDTIMEMS"
    ):
        trip_files.read_trip_csv(spark, str(tmp_path))
