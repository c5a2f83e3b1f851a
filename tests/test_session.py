from pyspark.sql import functions as F

from tabml.session import checkpoint_root, keeps_only_result, list_dirs, materialize
from tabml.sources.tables import spread


def test_spread_widens_only_narrow_scans(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(0, 100, 1, cores * 2)
    assert spread(narrow, "id").rdd.getNumPartitions() == cores
    assert spread(wide, "id") is wide
    assert sorted(r.id for r in spread(narrow, "id").collect()) == list(range(100))


def test_materialize_round_trips_and_cuts_lineage(spark):
    df = spark.range(50).withColumn("v", F.col("id") * 2).where(F.col("id") % 3 != 0)
    out = materialize(df, "round-trip")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in df.collect())
    assert out.columns == df.columns
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" in plan and "Filter" not in plan
    assert all(checkpoint_root(spark) in f for f in out.inputFiles())


def test_operators_leave_only_their_result(spark):
    @keeps_only_result
    def doubled(df):
        return materialize(df.withColumn("v", F.col("id") * 2), "inner")

    @keeps_only_result
    def summed(df):
        return materialize(doubled(df), "inner").agg(F.sum("v").alias("s"))

    before = set(list_dirs(spark, checkpoint_root(spark)))
    out = summed(spark.range(10))
    assert out.first().s == 90
    left = set(list_dirs(spark, checkpoint_root(spark))) - before
    assert [name.split("-")[0] for name in left if name.startswith(("work", "inner", "doubled", "summed"))] == ["summed"]
