"""Session-level helpers: the shared working folder and Hadoop file-system access.

Jobs that persist intermediate state (saved models, merged tables, streaming
checkpoints) write below the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``. Nothing is written to a machine-local temporary folder
unless the session runs in local mode and no folder was configured.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

# The folder for intermediate tables of the operator that is running, if it clears up after itself.
_work_dir: ContextVar[str | None] = ContextVar("work_dir", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    A cluster must name it in ``spark.checkpoint.dir``. A local session without
    one gets a fresh temporary folder, registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tabml-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():  # each call would make a folder
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def to_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, with the cluster's default file system where it names none."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toUri().toString()


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder below the shared
    checkpoint folder and read it back.

    Like a reliable checkpoint this cuts the lineage, so a lost executor costs a
    re-read rather than a recomputation. The stored table is compressed and
    columnar, so later reads prune columns and skip row groups.
    """
    spark = df.sparkSession
    inside = _work_dir.get()
    path = f"{inside}/{name}-{uuid.uuid4().hex[:12]}" if inside else fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorates an operator on a DataFrame: its result is stored, and the intermediate tables
    that it materialized on the way are removed.

    Worth it where the result is small beside them. Operators may call each other."""

    @functools.wraps(operator)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = fresh_dir(spark, "work")

        def work() -> DataFrame:
            _work_dir.set(path)
            return operator(df, *args, **kwargs)

        try:
            return materialize(copy_context().run(work), operator.__name__)
        finally:
            fs, made_here = _fs(spark, path)
            fs.delete(made_here, True)

    return run
