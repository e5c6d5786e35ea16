"""Stored tables that are changed by rewriting only the parts that hold a change.

Rows are dealt into parts by a hash of their key. Every version of a table is a
list of parts with the folder that each was written to, and a new version names
the old folder for each part it leaves alone::

    <root>/<version>/part=<n>/     the parts that this version wrote
    <root>/manifest-<version>/     rows (part, folder) of all parts, written last

Readers go by the newest manifest, so they never see a half-written version, and
older versions stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .snapshots import new_snapshot_id

PARTS = 64


def part_of(key: Column | str, count: int = PARTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def _manifests(spark: SparkSession, root: str) -> DataFrame:
    version = F.regexp_extract("_metadata.file_path", r"manifest-([^/]*)/", 1)
    return spark.read.schema("part int, folder string").parquet(f"{root}/manifest-*").select("*", version.alias("version"))


def versions(spark: SparkSession, root: str) -> list[str]:
    """The complete versions of a stored table, oldest first; one entry per write."""
    return [r[0] for r in _manifests(spark, root).select("version").distinct().orderBy("version").collect()]


def manifest(spark: SparkSession, root: str, version: str | None = None) -> dict[int, str]:
    """The folder of each part of a version, by default the newest."""
    version = version or versions(spark, root)[-1]
    rows = _manifests(spark, root).filter((F.col("version") == version) & F.col("part").isNotNull())
    return {r.part: r.folder for r in rows.collect()}


def read_parts(spark: SparkSession, root: str, schema: T.StructType, version: str | None = None,
               only: set[int] | None = None) -> DataFrame:
    """The rows of a stored table, or of the parts ``only``."""
    folders = [f"{folder}/part={part}" for part, folder in manifest(spark, root, version).items()
               if only is None or part in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_parts(rows: DataFrame, root: str, key: str, replaced: set[int] | None = None, count: int = PARTS) -> set[int]:
    """Write ``rows`` as a new version of the table under ``root``; return the parts written.

    With ``replaced``, ``rows`` is the new content of those parts and all others
    stay as they are in the newest version. Every version must deal the rows
    into the same ``count`` of parts.
    """
    spark = rows.sparkSession
    kept = {} if replaced is None else {p: f for p, f in manifest(spark, root).items() if p not in replaced}
    version = new_snapshot_id()
    folder = f"{root}/{version}"
    dealt = rows.withColumn("part", part_of(key, count))
    dealt.repartition("part").write.partitionBy("part").parquet(folder)
    written = {r.part for r in spark.read.schema(dealt.schema).parquet(folder).select("part").distinct().collect()}
    # A table without rows has a manifest too, with one row that names no part.
    entries = [*kept.items(), *((part, folder) for part in written)] or [(None, folder)]
    spark.createDataFrame(entries, "part int, folder string").coalesce(1).write.parquet(f"{root}/manifest-{version}")
    return written
