"""Delivered ZIP archives: expand, route, land, or convert straight to raw rows.

Opening a ZIP needs Python's zipfile, so archives are opened on executors,
one archive per row, in parallel across archives.  Members are read as
streams, so a task holds an archive and a block of rows, never all that was
unpacked, and no member passes through Spark's driver.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.functions.columns import is_stamp_text, stamp_instant
from clinarc.sources import landing
from clinarc.sources.csv_files import column_names, write_raw, written_counts
from clinarc.sources.csv_records import OpenQuote, text_records
from clinarc.sources.raw import ENTITIES, RAW_COLUMNS
from clinarc.sources.store import TableStore
from clinarc.sources.streams import store_file

MEMBER_SCHEMA = "archive_name string, member_path string, file_name string, bytes bigint"
RECORD_SCHEMA = "entity string, archive_name string, member_path string, error string, header array<string>, values array<string>"
ROWS_AT_ONCE = 5_000


def _members(content: bytes) -> Iterator[tuple[zipfile.ZipFile, int, zipfile.ZipInfo, str]]:
    """Every regular file of an archive, with its position and file name."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for position, info in enumerate(archive.infolist()):
            if not info.is_dir():
                yield archive, position, info, info.filename.rsplit("/", 1)[-1]


def _entity(file_name: str, allowed: list[str] | None) -> str | None:
    """The entity a file name stands for, or None if it is not allowed."""
    entity = file_name.rpartition(".")[0].lower() if "." in file_name else file_name.lower()
    return entity if allowed is None or entity in allowed else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Archives stored as files, as (archive_name, content)."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return df.select(landing.file_name(F.col("path")).alias("archive_name"), "content")


def expand_archives(archives: DataFrame) -> DataFrame:
    """One row per regular file member: archive, member path, file name and size.

    Folder entries give no row; members in sub-folders keep their path and
    are named by their last path segment.  Only the ZIP directories are read.
    """
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf["archive_name"], pdf["content"]):
                rows = [(name, info.filename, file_name, info.file_size) for _, _, info, file_name in _members(content)]
                yield pd.DataFrame(rows, columns=["archive_name", "member_path", "file_name", "bytes"])

    return archives.select("archive_name", "content").mapInPandas(expand, MEMBER_SCHEMA)


def route_members(members: DataFrame, allow: str | Iterable[str] | None = ENTITIES) -> DataFrame:
    """Members with their entity (lower-cased stem) and whether the allow-list accepts it."""
    allowed = landing.parse_allow_list(allow)
    entity = landing.entity_of(F.col("file_name"))
    return members.withColumn("entity", entity).withColumn("accepted", landing.accepted(entity, allowed))


def land_archives(archives: DataFrame, landing_root: str, stamp: str, reports: TableStore, allow=ENTITIES) -> DataFrame:
    """Store the accepted members of archives as files of one batch.

    A member lands at ``<delivery>-<position>/<stamp>/<file name>`` below the
    root, where delivery is a digest of the archive's name and content.  So
    members keep their names, none replaces another however many share one,
    and archives that arrive later under the same stamp leave earlier ones
    alone; an archive delivered again unchanged lands on itself.

    Returns the report, stored as ``landing_report``: archive_name,
    member_path, file_name, entity, accepted, landed_path and bytes of every
    regular member.
    """
    if not is_stamp_text(stamp):
        raise ValueError(f"not a batch stamp: {stamp!r}")
    allowed, root = landing.parse_allow_list(allow), landing_root.rstrip("/")

    def land(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf["archive_name"], pdf["content"]):
                delivery = hashlib.sha256(f"{name}\n".encode() + hashlib.sha256(content).digest()).hexdigest()[:32]
                rows = []
                for archive, position, info, file_name in _members(content):
                    landed = None
                    if _entity(file_name, allowed) is not None:
                        landed = f"{delivery}-{position}/{stamp}/{file_name}"
                        with archive.open(info) as member:
                            store_file(f"{root}/{landed}", member)
                    rows.append((name, info.filename, file_name, info.file_size, landed))
                yield pd.DataFrame(rows, columns=["archive_name", "member_path", "file_name", "bytes", "landed_path"])

    members = archives.select("archive_name", "content").mapInPandas(land, f"{MEMBER_SCHEMA}, landed_path string")
    report = members.select("archive_name", "member_path", "file_name", landing.entity_of(F.col("file_name")).alias("entity"),
                            F.col("landed_path").isNotNull().alias("accepted"), "landed_path", "bytes")
    return reports.write(report, "landing_report")


def _records(member: BinaryIO) -> Iterator[list[str]]:
    """Records of a member, by the rules of landed files."""
    return text_records(io.TextIOWrapper(member, encoding="utf-8-sig", newline=""))


def _judge(member: BinaryIO) -> tuple[list[str] | None, str | None]:
    """The header of a member, and why it cannot be converted (None if it can)."""
    header = None
    try:
        records = _records(member)
        header = next(records, None)
        if header is None:
            return None, "no header record"
        bad = sum(len(record) > len(header) for record in records)
    except UnicodeDecodeError:
        return header, "not valid UTF-8"
    except OpenQuote as error:
        return header, str(error)
    return header, f"{bad} records do not fit the header" if bad else None


def member_records(archives: DataFrame, allow=ENTITIES) -> DataFrame:
    """Records of the accepted members, all read as CSV by the rules of landed files.

    Each member first gives a row without values, which holds its header or
    its error; a member with an error gives no others.
    """
    allowed = landing.parse_allow_list(allow)
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf["archive_name"], pdf["content"]):
                for archive, _, info, file_name in _members(content):
                    entity = _entity(file_name, allowed)
                    if entity is None:
                        continue
                    with archive.open(info) as member:
                        header, error = _judge(member)
                    columns = column_names(header) if header else None
                    rows = [(entity, name, info.filename, error, columns, None)]
                    if not error:
                        with archive.open(info) as member:
                            records = _records(member)
                            next(records)
                            for values in records:
                                rows.append((entity, name, info.filename, None, columns, values + [""] * (len(columns) - len(values))))
                                if len(rows) >= ROWS_AT_ONCE:
                                    yield pd.DataFrame(rows, columns=names)
                                    rows = []
                    yield pd.DataFrame(rows, columns=names)

    return archives.select("archive_name", "content").mapInPandas(read, RECORD_SCHEMA)


def convert_archives(spark: SparkSession, archives: DataFrame, dest_root: str, stamp: str, allow=ENTITIES) -> DataFrame:
    """Write raw Parquet rows for every accepted member under ingested_at = stamp.

    Returns (entity, ingested_at, rows) for each entity with an accepted
    member, counted from the written files.  Members of one entity are united
    by header name; a column a member lacks is NULL in its rows.  A member
    that cannot be read as CSV is left out as a whole and listed in the table
    ``_reports/failed_members`` (entity, archive_name, member_path, error).
    """
    if not is_stamp_text(stamp):
        raise ValueError(f"not a batch stamp: {stamp!r}")
    records = member_records(archives, allow).persist()
    try:
        members = records.where("values is null")
        TableStore(spark, f"{dest_root.rstrip('/')}/_reports").write(
            members.where("error is not null").select("entity", "archive_name", "member_path", "error"), "failed_members")
        columns: dict[str, set[str]] = {}
        for row in members.select("entity", F.when(F.col("error").isNull(), F.col("header")).alias("header")).distinct().collect():
            columns.setdefault(row["entity"], set()).update(row["header"] or [])
        for entity in sorted(columns):
            known = RAW_COLUMNS.get(entity, [])
            record = F.map_from_arrays("header", "values")
            rows = records.where((F.col("entity") == entity) & F.col("values").isNotNull()).select(record.alias("record"))
            write_raw(rows.select(*[F.col("record")[c].alias(c) for c in [*known, *sorted(columns[entity] - set(known))]],
                                  stamp_instant(F.lit(stamp)).alias("ingested_at")), dest_root, entity, [stamp])
    finally:
        records.unpersist()
    return written_counts(spark, dest_root, [(entity, stamp) for entity in columns])


def skipped_members(routed: DataFrame) -> DataFrame:
    """Members not accepted by the allow-list."""
    return routed.where(~F.col("accepted")).select("archive_name", "member_path", "entity")
