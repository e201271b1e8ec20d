"""The landing zone: delivered files under ``<root>/<batch stamp>/<file>``.

Files are listed through Spark's ``binaryFile`` source without reading their
content.  Folders above the batch stamp are free, so deliveries that share a
stamp can each have one of their own.  Everything about a file
(its batch, its entity, whether it is accepted) is derived from its path
with column expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinarc.functions.columns import is_batch_stamp, stamp_instant
from clinarc.operators.incremental import high_water_mark, mark_literal
from clinarc.sources.raw import ENTITIES


def parse_allow_list(allow: str | Iterable[str] | None) -> list[str] | None:
    """Entities to accept: items trimmed and lower-cased.

    None accepts every entity.  An empty list (or a text with no items) is
    an error, so that a missing setting cannot silently accept nothing.
    """
    if allow is None:
        return None
    items = allow.split(",") if isinstance(allow, str) else list(allow)
    out = [i.strip().lower() for i in items if i is not None and i.strip()]
    if not out:
        raise ValueError("the allow-list of entities is empty")
    return out


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Paths of every file under root, recursively; file content is not read.

    Folder names may contain ':' (batch stamps), which globbing cannot take,
    so the root is listed recursively instead of matched by pattern.  Like
    every Spark file source it skips hidden names (starting with '.' or
    '_').  The paths come from Spark's file index, as a scan would leave out
    files of zero bytes, which have to be reported.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).inputFiles()
    return spark.createDataFrame([(unquote(path),) for path in files], "path string")


def file_name(path: Column) -> Column:
    """Last path segment."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder_name(path: Column) -> Column:
    """The segment before the file name (the batch folder)."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def entity_of(path: Column) -> Column:
    """File name without its last extension, lower-cased."""
    return F.lower(F.regexp_replace(file_name(path), r"\.[^.]*$", ""))


def extension_of(path: Column) -> Column:
    """Last extension of the file name, lower-cased; '' when there is none."""
    return F.lower(F.regexp_extract(file_name(path), r"\.([^./]*)$", 1))


def is_csv(path: Column) -> Column:
    return extension_of(path) == F.lit("csv")


def accepted(entity: Column, allow: list[str] | None) -> Column:
    if allow is None:
        return F.lit(True)
    return F.coalesce(entity.isin(*allow), F.lit(False))


def route_entities(files: DataFrame, allow: str | Iterable[str] | None = ENTITIES, path_col: str = "path") -> DataFrame:
    """(path, entity, accepted): accepted when the file is CSV and its entity allowed."""
    allowed = parse_allow_list(allow)
    p = F.col(path_col)
    return files.select(
        p.alias("path"),
        entity_of(p).alias("entity"),
        (is_csv(p) & accepted(entity_of(p), allowed)).alias("accepted"),
    )


def discover_batches(files: DataFrame, path_col: str = "path") -> DataFrame:
    """(path, ingested_at, entity) of CSV files whose folder is a valid batch stamp.

    No allow-list is applied here.
    """
    p = F.col(path_col)
    folder = folder_name(p)
    return files.where(is_csv(p) & is_batch_stamp(folder)).select(
        p.alias("path"), stamp_instant(folder).alias("ingested_at"), entity_of(p).alias("entity")
    )


def batch_mark(ledger: DataFrame):
    """Greatest ingested_at of a read ledger as a literal, or None when it is empty."""
    micros = high_water_mark(ledger, "ingested_at")
    return None if micros is None else mark_literal(micros)


def pending_batches(discovered: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """(ingested_at, files) of batches strictly above the ledger's mark.

    Every batch is pending when the ledger is absent or has no valid row.
    """
    mark = batch_mark(ledger) if ledger is not None else None
    batches = discovered if mark is None else discovered.where(F.col("ingested_at") > mark)
    return batches.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("files"))


def late_batches(discovered: DataFrame, ledger: DataFrame) -> DataFrame:
    """(ingested_at, files) of batches at or below the mark that the ledger lacks."""
    mark = batch_mark(ledger)
    if mark is None:
        return discovered.limit(0).groupBy("ingested_at").agg(F.count(F.lit(1)).alias("files"))
    done = ledger.select("ingested_at")
    late = discovered.where(F.col("ingested_at") <= mark).join(done, "ingested_at", "left_anti")
    return late.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("files"))


def batch_completeness(discovered: DataFrame, expected: Iterable[str] = ENTITIES) -> DataFrame:
    """(ingested_at, entity, status) per batch: present, missing or unexpected.

    Expected entities are attached to each batch by exploding a literal
    array, so no join is needed; several files of one entity give one row.
    """
    expected = [e.lower() for e in expected]
    exp_array = F.array(*[F.lit(e) for e in expected])
    batches = discovered.select("ingested_at").distinct()
    wanted = batches.select("ingested_at", F.explode(exp_array).alias("entity"),
                            F.lit(True).alias("_expected"), F.lit(False).alias("_present"))
    present = discovered.select("ingested_at", "entity", F.lit(False).alias("_expected"),
                                F.lit(True).alias("_present"))
    both = wanted.unionByName(present).groupBy("ingested_at", "entity").agg(
        F.max("_expected").alias("e"), F.max("_present").alias("p")
    )
    status = (
        F.when(F.col("e") & F.col("p"), F.lit("present"))
        .when(F.col("e"), F.lit("missing"))
        .otherwise(F.lit("unexpected"))
    )
    return both.select("ingested_at", "entity", status.alias("status"))


def stamp_candidates(texts: list[Column], frames: list[DataFrame]) -> DataFrame:
    """Distinct candidate stamp texts from several columns of several frames."""
    out = None
    for df, c in zip(frames, texts):
        part = df.select(c.alias("stamp_text"))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def validate_stamps(candidates: DataFrame) -> DataFrame:
    """(stamp_text, is_valid) for each candidate text."""
    return candidates.select("stamp_text", is_batch_stamp("stamp_text").alias("is_valid"))
