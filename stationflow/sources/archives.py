"""Validate zip archives and extract their members to a landing directory."""

import hashlib
import io
import json
import lzma
import os
import re
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from stationflow.cluster import arrow_schema, materialize, ensure_min_partitions
from stationflow.sources.journal import qualify_path

INFLATED_BYTES = 128 * 1024 * 1024
EXTRACTED = "extracted"
UNREADABLE = "unreadable"
MANIFEST = """archive_id bigint, archive_year int, member string, n_bytes bigint, sha256 string,
    status string, path string"""

# Exceptions the standard library raises for corrupt, truncated or encrypted zip data.
_CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_SUCCESS_MARKER = "_members.json"
_CHUNK_BYTES = 1 << 20


def flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results, yielding each one without buffering."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                for result in func(batch.slice(index, 1).to_pylist()[0]):
                    yield pa.RecordBatch.from_pylist([result], output_schema)

    return df.mapInArrow(map_batches, schema)


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path that a task can use."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    root, path = re.fullmatch(
        r"(\w+://[^/]*)(.*)", re.sub(r"^s3[an]:", "s3:", uri)
    ).groups()
    file_system, bucket = fs.FileSystem.from_uri(root)
    return file_system, bucket.rstrip("/") + path


@contextmanager
def _translate_zip_errors() -> Iterator[None]:
    """Re-raise zip errors as ``BadZipFile`` to distinguish them from landing directory failures."""
    try:
        yield
    except _CORRUPT_ZIP_ERRORS as error:
        raise zipfile.BadZipFile from error


def _open_archive(content: bytes | None) -> tuple[zipfile.ZipFile, list[str]]:
    """Return the open archive and its file paths. Duplicate paths resolve to the last entry."""
    with _translate_zip_errors():
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    return archive, [
        name for name in dict.fromkeys(archive.namelist()) if not name.endswith("/")
    ]


def _read_chunks(archive: zipfile.ZipFile, member: str) -> Iterator[bytes]:
    """Yield a member's content in chunks. Its checksum is verified at EOF."""
    with _translate_zip_errors(), archive.open(member) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk


def verified_members(content: bytes | None) -> Iterator[tuple[str, BinaryIO]]:
    """Yield the path and content of each file in an archive, or nothing if any is unreadable.

    Data decompressed during validation is reused. Archives too large to buffer in memory are
    decompressed a second time.
    """
    try:
        archive, members = _open_archive(content)
        fits_in_memory = (
            sum(archive.getinfo(member).file_size for member in members)
            <= INFLATED_BYTES
        )
        buffers = [
            b"".join(chunk for chunk in _read_chunks(archive, name) if fits_in_memory)
            for name in members
        ]
    except zipfile.BadZipFile:
        return
    for member, data in zip(members, buffers, strict=True):
        yield member, io.BytesIO(data) if fits_in_memory else archive.open(member)


def _extract_archive(content: bytes | None, uri: str, force: bool) -> list[dict] | None:
    """Extract one archive and return its member metadata, or ``None`` if it is unreadable.

    Each member is decompressed once, to a temporary file. These are renamed only after all members
    have been read successfully, so concurrent task attempts never expose a partial file. The
    success marker is written last.
    """
    file_system, folder = resolve_file_system(uri)
    if not force and file_system.get_file_info(f"{folder}/{_SUCCESS_MARKER}").is_file:
        with file_system.open_input_stream(f"{folder}/{_SUCCESS_MARKER}") as stream:
            return json.loads(stream.read())
    temp_paths, members = {}, []

    def open_temp_file(file_name: str) -> pa.NativeFile:
        file_system.create_dir(folder)
        temp_paths[file_name] = f"{folder}/_{uuid.uuid4().hex}.draft"
        return file_system.open_output_stream(temp_paths[file_name], compression=None)

    try:
        archive, member_paths = _open_archive(content)
        for index, member in enumerate(member_paths):
            # Sanitise untrusted member paths to prevent path traversal and name collisions.
            file_name = f"{index:05d}-" + re.sub(
                r"[^\w.-]", "_", member[-100:], flags=re.ASCII
            )
            n_bytes, digest = archive.getinfo(member).file_size, hashlib.sha256()
            already_extracted = (
                not force
                and file_system.get_file_info(f"{folder}/{file_name}").size == n_bytes
            )
            with (
                pa.MockOutputStream()
                if already_extracted
                else open_temp_file(file_name)
            ) as sink:
                for chunk in _read_chunks(archive, member):
                    digest.update(chunk)
                    sink.write(chunk)
            metadata = {
                "member": member,
                "n_bytes": n_bytes,
                "sha256": digest.hexdigest(),
            }
            members.append(metadata | {"file": file_name})
    except zipfile.BadZipFile:
        for temp_path in temp_paths.values():
            file_system.delete_file(temp_path)
        return None
    if members:
        with open_temp_file(_SUCCESS_MARKER) as sink:
            sink.write(json.dumps(members).encode())
    for file_name, temp_path in temp_paths.items():
        file_system.move(temp_path, f"{folder}/{file_name}")
    return members


def _write_mount_marker(spark: SparkSession, root: str) -> str | None:
    """Create a marker directory under a ``file:`` root so tasks can verify it is a shared mount."""
    if not root.startswith("file:"):
        return None
    file_system, marker_path = resolve_file_system(
        f"{root}/_mounts/{spark.sparkContext.applicationId}"
    )
    file_system.create_dir(marker_path)
    return marker_path


def extract_archives(
    archives: DataFrame, landing_dir: str, force: bool = False
) -> DataFrame:
    """Extract each archive to ``landing_dir/year=.../archive=...`` and return the ``MANIFEST``.

    Unless ``force`` is set, fully extracted archives are skipped and partial extractions resume.
    An unreadable archive produces no files and one ``UNREADABLE`` row. Fails if the directory is
    not shared by the executors, since files on an executor's local disk would be lost with it.
    """
    root = qualify_path(archives.sparkSession, landing_dir)
    marker_path = _write_mount_marker(archives.sparkSession, root)

    def extract(archive: dict) -> Iterator[dict]:
        if marker_path and not os.path.isdir(marker_path):
            raise RuntimeError(f"{root} is not a folder that all executors share")
        content = archive.pop("content")
        folder = (
            f"{root}/year={archive['archive_year']}/archive={archive['archive_id']}"
        )
        members = _extract_archive(content, folder, force)
        if members is None:
            yield archive | {"member": "", "status": UNREADABLE}
        for member in members or ():
            yield archive | member | {
                "status": EXTRACTED,
                "path": f"{folder}/{member['file']}",
            }

    partitioned_df = ensure_min_partitions(
        archives.select("archive_id", "archive_year", "content")
    )
    return materialize(flat_map(partitioned_df, extract, MANIFEST))
