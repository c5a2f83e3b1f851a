"""A labelled corpus stored as one folder per class and one file per document.

Tasks list the class folders, and read and write the files, on any file system that the cluster
shares (local or mounted folders, HDFS, object stores). Files arrive whole, line breaks and all; the
class name is the parent folder and the document id the file name. Class ids are the
0-based positions of the names in sorted order, ranked over the small table of
distinct names. Files and folders whose names start with ``.`` or ``_`` are not part of the corpus.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as files
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tabml.session import list_dirs, materialize, to_uri

READ_BYTES = 128 << 20  # text that one task reads
BATCH_BYTES = 8 << 20


def write_class_folders(df: DataFrame, root: str, key: str, text: str, label: str) -> None:
    """Write each row's ``text`` (NULL as empty) to ``root/<label>/<key>`` as
    UTF-8; rows without a label or key are skipped. A file gets its name once it is complete, so a
    task that fails leaves no half-written document, and one that runs again replaces its files."""
    uri = to_uri(df.sparkSession, root)
    rows = df.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).cast("string").alias("k"), F.col(text).alias("t"), F.col(label).alias("c"))

    def write(part: Iterable[Row]) -> None:
        store, base = files.FileSystem.from_uri(uri)
        made = set()
        for r in part:
            folder = f"{base}/{r['c']}"
            if folder not in made:
                store.create_dir(folder)
                made.add(folder)
            unfinished = f"{folder}/.{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished, compression=None) as out:
                out.write((r["t"] or "").encode("utf-8"))
            store.move(unfinished, f"{folder}/{r['k']}")

    rows.foreachPartition(write)


def _list(uri: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    store, base = files.FileSystem.from_uri(uri)
    for name in (n for batch in batches for n in batch.column(0).to_pylist()):
        found = [f for f in store.get_file_info(files.FileSelector(f"{base}/{name}", recursive=True))
                 if f.is_file and not any(p.startswith((".", "_")) for p in f.path[len(base):].split("/"))]
        yield pa.RecordBatch.from_pydict({"path": pa.array([f.path for f in found], pa.string()),
                                          "size": pa.array([f.size for f in found], pa.int64())})


def _read(uri: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    store, _ = files.FileSystem.from_uri(uri)

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string()), "content": pa.array(contents, pa.binary())})

    paths, contents, held = [], [], 0
    for path in (p for b in batches for p in b.column(0).to_pylist()):
        with store.open_input_stream(path, compression=None) as source:
            contents.append(source.read())
        paths.append(path)
        held += len(contents[-1])
        if held >= BATCH_BYTES:
            yield batch()
            paths, contents, held = [], [], 0
    if paths:
        yield batch()


def read_class_folders(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, text, label, label_name)`` for every file below the class folders of ``root``."""
    uri = to_uri(spark, root)
    folders = [(n,) for n in list_dirs(spark, root) if not n.startswith((".", "_"))]
    tasks = max(1, min(len(folders), spark.sparkContext.defaultParallelism))
    found = materialize(spark.createDataFrame(folders, "name string").repartition(tasks)
                        .mapInArrow(lambda b: _list(uri, b), "path string, size long"), "corpus-files")
    size = found.agg(F.sum("size")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(size / READ_BYTES))
    parts = F.split(F.col("path"), "/")
    docs = (found.select("path").repartition(tasks, "path").mapInArrow(lambda b: _read(uri, b), "path string, content binary")
            .select(F.element_at(parts, -1).try_cast("bigint").alias("doc_id"),
                    F.decode(F.col("content"), "UTF-8").alias("text"), F.element_at(parts, -2).alias("label_name")))
    names = found.select(F.element_at(parts, -2).alias("label_name")).distinct()
    ids = names.withColumn("label", (F.row_number().over(Window.orderBy("label_name")) - 1).cast("int"))
    # One row per class folder; adaptive execution broadcasts it when it is small.
    return docs.join(ids, "label_name").select("doc_id", "text", "label", "label_name")
