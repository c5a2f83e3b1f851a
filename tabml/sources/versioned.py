"""Keyed Parquet tables maintained by merges.

The rows of a table lie in a fixed number of buckets by the hash of their key. A merge reads and
writes only the buckets that its new rows fall into; the files of all others stay as they are. It
then commits a small list that names the current folder of every bucket. Readers follow the newest
committed list, so they see a merge as a whole or not at all.

A merge whose version number is fixed by the caller (a streaming micro-batch id) is idempotent: if a
failure makes it run again after its commit, nothing changes, so rows are neither lost nor counted
twice. One writer at a time is assumed. Replaced bucket folders are kept for readers of earlier
versions.

Two merge kinds are offered: *replace* (an upsert: a key's row is replaced by
the new one) and *add* (numeric columns of equal keys are summed), which keeps
running counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.session import list_dirs, materialize, path_exists

BUCKETS = 32
LIST = "bucket int, folder string"


def _newest(spark: SparkSession, path: str, at_most: int | None = None) -> tuple[int, list[str | None]]:
    """Number of the newest committed version and the folder of each of its buckets; 0 and no bucket when none."""
    for name in reversed(list_dirs(spark, f"{path}/versions")):
        number = int(name[1:].partition("-")[0])
        if (at_most is None or number <= at_most) and path_exists(spark, f"{path}/versions/{name}/_SUCCESS"):
            rows = spark.read.schema(LIST).parquet(f"{path}/versions/{name}").collect()
            return number, [r["folder"] for r in sorted(rows, key=lambda r: r["bucket"])]
    return 0, []


def _read(spark: SparkSession, path: str, folders: list[str | None], schema) -> DataFrame:
    used = [f"{path}/{f}" for f in folders if f]
    return spark.read.schema(schema).parquet(*used) if used else spark.createDataFrame([], schema)


def read_version(spark: SparkSession, path: str, schema, at_most: int | None = None) -> DataFrame:
    """Rows of the newest committed version (at most ``at_most``); empty when none."""
    return _read(spark, path, _newest(spark, path, at_most)[1], schema)


def _merge(spark: SparkSession, path: str, updates: DataFrame, keys: list[str], version: int | None, buckets: int,
           combine: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
    done, folders = _newest(spark, path)
    if version is not None and version <= done:
        return version
    folders = folders or [None] * buckets
    bucket = F.pmod(F.xxhash64(*keys), F.lit(len(folders))).cast("int")
    new = materialize(updates.withColumn("_bucket", bucket), "updates")
    touched = [r[0] for r in new.select("_bucket").distinct().collect()]
    if touched:
        old = _read(spark, path, [folders[b] for b in touched], updates.schema)
        written = f"rows/{uuid.uuid4().hex}"
        (combine(old, new.drop("_bucket")).withColumn("_bucket", bucket).repartition("_bucket")
         .write.partitionBy("_bucket").parquet(f"{path}/{written}"))
        for b in touched:
            folders[b] = f"{written}/_bucket={b}"
    version = version or done + 1
    (spark.createDataFrame(list(enumerate(folders)), LIST).coalesce(1)
     .write.parquet(f"{path}/versions/v{version:010d}-{uuid.uuid4().hex}"))
    return version


def merge_replace(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                  version: int | None = None, buckets: int = BUCKETS) -> int:
    """Upsert ``updates`` by ``keys``: present keys get the new row, new keys are
    inserted, nothing is deleted. ``updates`` must hold each key once and have the table's
    schema. ``buckets`` counts for a new table only. Returns the version written."""

    def replace(old: DataFrame, new: DataFrame) -> DataFrame:
        present = new.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
        return old.join(present, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys], "left_anti").unionByName(new)

    return _merge(spark, path, updates, list(keys), version, buckets, replace)


def merge_add(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
              version: int | None = None, buckets: int = BUCKETS) -> int:
    """Add ``updates`` into the table: numeric columns of equal keys are summed
    (a NULL counts as 0). Otherwise like :func:`merge_replace`."""
    sums = [F.coalesce(F.sum(f.name), F.lit(0)).cast(f.dataType).alias(f.name)
            for f in updates.schema.fields if f.name not in keys]

    def add(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new).groupBy(*keys).agg(*sums)

    return _merge(spark, path, updates, list(keys), version, buckets, add)
