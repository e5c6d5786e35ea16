"""Versioned snapshots: a set of tables written together, marked complete last.

Layout under a snapshot root::

    <root>/<snapshot_id>/attempt-<uuid>/<table>/   one Parquet table per name
    <root>/<snapshot_id>/manifest-<uuid>/          rows (snapshot_id, attempt, tbl, rows)

Every write attempt goes to a new folder, and its manifest is written only
after all of its tables are in place, so readers (which look only at
manifests) never see a half-written snapshot. Nothing is ever overwritten
or deleted: a failed attempt leaves a folder no manifest names, and writing
a snapshot id that already has a manifest is skipped, which makes replays
idempotent.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

# Tables of one snapshot written at the same time.
MAX_CONCURRENT_WRITES = 8

MANIFEST_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.StringType(), False),
    T.StructField("attempt", T.StringType(), False),
    T.StructField("tbl", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
])


def new_snapshot_id() -> str:
    """A time-ordered id for snapshots that have no natural batch id."""
    return f"t{time.time_ns():020d}"


def batch_snapshot_id(batch_id: int) -> str:
    """Snapshot id of a numbered batch; ids sort in batch order."""
    return f"b{int(batch_id) + 1:020d}"


def _folder(root: str, snapshot_id: str) -> str:
    return f"{root.rstrip('/')}/{snapshot_id}"


def read_manifest(spark: SparkSession, root: str, snapshot_id: str = "*") -> DataFrame | None:
    """Manifest rows of one snapshot, or of all complete ones; None if none.

    When a snapshot has several complete attempts, the lowest attempt id is
    the one every reader uses.
    """
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{_folder(root, snapshot_id)}/manifest-*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    chosen = rows.groupBy("snapshot_id").agg(F.min("attempt").alias("attempt"))
    result = rows.join(chosen, ["snapshot_id", "attempt"], "left_semi")
    return result if not result.isEmpty() else None


def is_complete(spark: SparkSession, root: str, snapshot_id: str) -> bool:
    return read_manifest(spark, root, snapshot_id) is not None


def complete_snapshots(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """``(snapshot_id, attempt)`` of every complete snapshot, oldest first.

    One row per snapshot: the list grows with the number of loads, not data.
    """
    manifests = read_manifest(spark, root)
    if manifests is None:
        return []
    rows = manifests.select("snapshot_id", "attempt").distinct().orderBy("snapshot_id").collect()
    return [(r["snapshot_id"], r["attempt"]) for r in rows]


def latest_snapshot(spark: SparkSession, root: str) -> tuple[str, str] | None:
    snaps = complete_snapshots(spark, root)
    return snaps[-1] if snaps else None


def table_folder(root: str, snapshot_id: str, attempt: str, name: str) -> str:
    return f"{_folder(root, snapshot_id)}/attempt-{attempt}/{name}"


def attempt_of(spark: SparkSession, root: str, snapshot_id: str) -> str:
    manifest = read_manifest(spark, root, snapshot_id)
    if manifest is None:
        raise FileNotFoundError(f"snapshot {snapshot_id} under {root} is not complete")
    return manifest.first()["attempt"]


def read_snapshot_table(spark: SparkSession, root: str, snapshot_id: str, name: str,
                        schema: T.StructType | None = None, attempt: str | None = None) -> DataFrame:
    attempt = attempt or attempt_of(spark, root, snapshot_id)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_folder(root, snapshot_id, attempt, name))


def write_snapshot(tables: dict[str, DataFrame], root: str, snapshot_id: str,
                   partition_by: dict[str, list[str]] | None = None) -> DataFrame:
    """Write ``tables`` as snapshot ``snapshot_id`` and return its manifest.

    Row counts in the manifest are read back from the written files. An
    already complete snapshot is left untouched and its manifest returned.
    """
    spark = next(iter(tables.values())).sparkSession
    existing = read_manifest(spark, root, snapshot_id)
    if existing is not None:
        return existing
    attempt = uuid.uuid4().hex
    partition_by = partition_by or {}

    @inheritable_thread_target(spark)
    def write_one(name: str) -> tuple[str, str, str, int]:
        path = table_folder(root, snapshot_id, attempt, name)
        writer = tables[name].write.mode("errorifexists")
        if name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(path)
        return (snapshot_id, attempt, name, spark.read.schema(tables[name].schema).parquet(path).count())

    # The tables are independent jobs: submitted together, the small ones
    # fill the task slots the large ones leave idle instead of queueing.
    with ThreadPoolExecutor(max_workers=min(len(tables), MAX_CONCURRENT_WRITES)) as pool:
        counts = list(pool.map(write_one, tables))
    manifest = spark.createDataFrame(counts, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").parquet(
        f"{_folder(root, snapshot_id)}/manifest-{attempt}")
    return read_manifest(spark, root, snapshot_id)
