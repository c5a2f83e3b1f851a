"""Running counts kept current while log files arrive.

Each job reads a folder as a file stream. Every micro-batch is aggregated as an
ordinary batch DataFrame and added into a kept result table (see
``tabml.sources.versioned``). The stream's checkpoint records which files
each batch holds, and the table version a batch writes is fixed by its batch
id. A batch replayed after a failure therefore rewrites the same version from
the same base, and a restarted stream resumes with the next unseen files. No
row is lost or counted twice. Late rows need no watermark, because counts are
merged into the table rather than held in streaming state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import decode_amount_long, in_box, year_month
from tabml.plans.baskets import user_aisle_counts
from tabml.session import fresh_dir, is_dir
from tabml.sources.tables import ddl, read_table, table_path
from tabml.sources.versioned import merge_add, read_version


def run_additive(spark: SparkSession, source: str, table: str, glob: str, result: str, checkpoint: str,
                 summarise: Callable[[DataFrame], DataFrame], keys: list[str],
                 files_per_batch: int | None = None) -> None:
    """Process every file of ``source`` matching ``glob`` not yet seen by
    ``checkpoint``: each micro-batch's ``summarise`` output is added into the
    table at ``result`` by ``keys``. Returns when the available files are done."""
    reader = spark.readStream.schema(ddl(table)).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)

    def add(batch: DataFrame, batch_id: int) -> None:
        merge_add(spark, result, summarise(batch), keys, version=batch_id + 1)

    q = (stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# --- per-job summaries and result views ---------------------------------------------------

CLICK_DETAIL = "uid bigint, month string, pid int, clicks bigint"
LOAN_MONTHLY = "uid bigint, month string, loans bigint, amount bigint, instalments bigint"
AISLE_COUNTS = "user_id bigint, aisle string, n bigint"
PLACE_COUNTS = "place_id bigint, checkins bigint, in_box bigint"


def click_summary(batch: DataFrame) -> DataFrame:
    """Page views per (uid, calendar month, page); malformed times are dropped."""
    return (batch.withColumn("month", year_month("click_time")).where(F.col("month").isNotNull())
            .groupBy("uid", "month", "pid").agg(F.count(F.lit(1)).alias("clicks")))


def click_view(detail: DataFrame) -> DataFrame:
    return detail.groupBy("uid", "month").agg(F.sum("clicks").cast("bigint").alias("clicks"),
                                             F.count("pid").cast("bigint").alias("pages"))


def loan_summary(batch: DataFrame) -> DataFrame:
    """Loans, decoded amount and instalments per (uid, calendar month)."""
    return (batch.withColumn("month", year_month("loan_time")).where(F.col("month").isNotNull())
            .groupBy("uid", "month")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.coalesce(F.sum(decode_amount_long("loan_amount")), F.lit(0)).cast("bigint").alias("amount"),
                 F.coalesce(F.sum("plannum"), F.lit(0)).cast("bigint").alias("instalments")))


def place_summary(batch: DataFrame) -> DataFrame:
    return batch.groupBy("place_id").agg(F.count(F.lit(1)).alias("checkins"),
                                         F.sum(in_box("x", "y").cast("bigint")).alias("in_box"))


def place_view(counts: DataFrame) -> DataFrame:
    return counts.select("place_id", "checkins", "in_box", (F.col("in_box") > 10).alias("busy"))


def aisle_summary(spark: SparkSession, lookups_root: str) -> Callable[[DataFrame], DataFrame]:
    products = read_table(spark, lookups_root, "shop_products")
    orders = read_table(spark, lookups_root, "basket_orders")
    aisles = read_table(spark, lookups_root, "aisles")
    return lambda batch: user_aisle_counts(batch, products, orders, aisles)


# --- jobs over a folder of tables --------------------------------------------------------

def _run(spark, root, table, summarise, keys, schema, result=None, checkpoint=None, files_per_batch=None):
    result = result or fresh_dir(spark, f"{table}-stream-table")
    checkpoint = checkpoint or fresh_dir(spark, f"{table}-stream-checkpoint")
    path = table_path(root, table)
    # A table is one file, or a folder of part files that may still grow.
    source, glob = (path, "*.parquet") if is_dir(spark, path) else (root, f"{table}.parquet")
    run_additive(spark, source, table, glob, result, checkpoint, summarise, keys, files_per_batch)
    return read_version(spark, result, schema)


def click_stream_features(spark: SparkSession, root: str, result: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    return click_view(_run(spark, root, "page_clicks", click_summary, ["uid", "month", "pid"],
                           CLICK_DETAIL, result, checkpoint, files_per_batch))


def loan_stream_monthly(spark: SparkSession, root: str, result: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    return _run(spark, root, "credit_loans", loan_summary, ["uid", "month"], LOAN_MONTHLY, result, checkpoint)


def user_aisle_stream_counts(spark: SparkSession, root: str, result: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    return _run(spark, root, "basket_lines", aisle_summary(spark, root), ["user_id", "aisle"],
                AISLE_COUNTS, result, checkpoint)


def checkin_place_stream_counts(spark: SparkSession, root: str, result: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    return place_view(_run(spark, root, "checkins", place_summary, ["place_id"], PLACE_COUNTS,
                           result, checkpoint))
