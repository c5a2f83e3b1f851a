"""What borrowers still owe at the end of every month, as their instalments fall due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.columns import decode_amount_long, year_month
from tabml.session import fresh_dir
from tabml.sources.tables import read_table


def checked_loans(loans: DataFrame) -> DataFrame:
    """Each loan once, with its decoded ``amount`` and, if it can't be used, the ``reason``."""
    amount = decode_amount_long("loan_amount")
    readable = year_month("loan_time").isNotNull() & F.try_to_timestamp("loan_time", F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    reason = (F.when(F.col("uid").isNull(), "no user").when(amount.isNull(), "no amount")
              .when(~F.coalesce(F.col("plannum") >= 1, F.lit(False)), "no instalments")
              .when(~F.coalesce(readable, F.lit(False)), "unreadable time"))
    return loans.distinct().withColumn("amount", amount).withColumn("reason", reason)


def _month_text(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12), F.pmod(number, F.lit(12)) + 1)


def monthly_exposure(loans: DataFrame, users: DataFrame) -> DataFrame:
    """What each user borrowed (``lent``), had to repay (``due``) and still ``owed`` in every month from
    their first loan to their last instalment, and whether that was over their credit limit.

    A loan is repaid in ``plannum`` equal parts, one in each month after its own. Loans of a user with
    the same month and number of parts are added up before their parts are laid out, so the work per
    user depends on months, not on loans. ``over_limit`` is null without a user or limit."""
    number = F.substring("loan_time", 1, 4).cast("int") * 12 + F.substring("loan_time", 6, 2).cast("int") - 1
    taken = loans.groupBy("uid", number.alias("m"), "plannum").agg(F.sum("amount").alias("amount"))
    parts = taken.select("uid", F.explode(F.sequence(F.col("m") + 1, F.col("m") + F.col("plannum"))).alias("m"),
                         F.lit(0).cast("long").alias("lent"), (F.col("amount") / F.col("plannum")).alias("due"))
    active = (taken.select("uid", "m", F.col("amount").alias("lent"), F.lit(0.0).alias("due")).unionByName(parts)
              .groupBy("uid", "m").agg(F.sum("lent").alias("lent"), F.sum("due").alias("due")))
    # Months without activity are those up to the next active one.
    of_user = Window.partitionBy("uid").orderBy("m")
    idle = F.struct(F.lit(0).cast("long").alias("lent"), F.lit(0.0).alias("due"))
    gap = F.coalesce(F.lead("m").over(of_user), F.col("m") + 1)
    months = (active.withColumn("_end", gap).select("uid", "m", "lent", "due", F.explode(F.sequence("m", F.col("_end") - 1)).alias("_m"))
              .withColumn("_now", F.when(F.col("_m") == F.col("m"), F.struct("lent", "due")).otherwise(idle))
              .select("uid", F.col("_m").alias("m"), "_now.*"))
    so_far = of_user.rowsBetween(Window.unboundedPreceding, 0)
    owed = F.greatest(F.round(F.sum("lent").over(so_far) - F.sum("due").over(so_far), 2), F.lit(0.0))
    limits = users.select("uid", decode_amount_long("limit").alias("_limit"))
    return (months.withColumn("owed", owed).join(limits, "uid", "left")
            .select("uid", _month_text(F.col("m")).alias("month"), "lent", "due", "owed",
                    (F.col("owed") > F.col("_limit")).alias("over_limit")))


def credit_exposure(spark: SparkSession, root: str, aside_dir: str | None = None) -> DataFrame:
    """Every borrower's debt by month. Loans that can't be used are written to ``aside_dir`` with the reason."""
    loans = checked_loans(read_table(spark, root, "credit_loans"))
    loans.where(F.col("reason").isNotNull()).write.parquet(aside_dir or fresh_dir(spark, "loans-set-aside"))
    return monthly_exposure(loans.where(F.col("reason").isNull()), read_table(spark, root, "credit_users"))
