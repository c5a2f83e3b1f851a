"""Place prediction from map check-ins by nearest neighbours.

The model input is one map block of check-ins, restricted to places seen more
than ten times there, with calendar features of the check-in time. Features
are standardised with population statistics, and each check-in's place is
predicted by majority vote of its k nearest neighbours.

Neighbour search is exact and goes by cells (see ``tabml.operators.cells``). For
cross-validation, one search at the largest k skips each row's own fold and
serves every candidate k. The approximate search over the whole map compares
only rows in neighbouring grid cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import calendar_features, in_box
from tabml.operators.blocks import vote
from tabml.operators.cells import nearest_by_cells
from tabml.operators.ranking import holdout_split, stratified_folds
from tabml.operators.scaling import fit_standard, minmax_scale
from tabml.session import fresh_dir, materialize
from tabml.sources.tables import read_table

FEATURES = ["x", "y", "accuracy", "day", "hour", "weekday"]
NUMERIC = ["x", "y", "accuracy", "time"]
KS = (3, 5, 10)
SEED = 2016
MIN_CHECKINS = 10  # a place must have more than this many check-ins in the block


def with_calendar(df: DataFrame, time: str = "time") -> DataFrame:
    return df.withColumns(calendar_features(time))


def box(checkins: DataFrame) -> DataFrame:
    """Check-ins strictly inside the block 1.0 < x < 1.25, 2.5 < y < 2.75."""
    return checkins.where(in_box("x", "y"))


def model_rows(checkins: DataFrame, min_checkins: int = MIN_CHECKINS) -> DataFrame:
    """Block check-ins of places with more than ``min_checkins`` rows in the block,
    with day, hour and weekday instead of the raw time."""
    inside = box(checkins)
    busy = (inside.groupBy("place_id").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > min_checkins).select("place_id"))
    return (with_calendar(inside.join(busy, "place_id", "left_semi"))
            .select("row_id", "x", "y", "accuracy", "day", "hour", "weekday", "place_id"))


def _vector(stats, cols=FEATURES):
    return F.array(*[stats.scale(c) for c in cols])


def knn_predict(rows: DataFrame, test: DataFrame, train: DataFrame, k: int = 5) -> DataFrame:
    """Predict the place of each ``test`` row from the ``train`` rows."""
    stats = fit_standard(train, FEATURES)
    q = test.select("row_id", _vector(stats).alias("v"))
    r = train.select("row_id", "place_id", _vector(stats).alias("v"))
    nb = nearest_by_cells(q, r, "row_id", "row_id", "place_id", "v", k)
    pred = vote(nb, "row_id", "place_id", [k]).drop("k")
    return test.select("row_id", "place_id").join(pred, "row_id", "left")


def cv_accuracy(rows: DataFrame, stats, ks=KS) -> DataFrame:
    """Fold accuracy per k: each fold's rows predicted from the other folds."""
    q = rows.select("row_id", "fold", _vector(stats).alias("v"))
    r = rows.select("row_id", "place_id", "fold", _vector(stats).alias("v"))
    nb = nearest_by_cells(q, r, "row_id", "row_id", "place_id", "v", max(ks), fold="fold")
    pred = vote(nb, "row_id", "place_id", ks)
    truth = rows.select("row_id", "fold", F.col("place_id").alias("truth"))
    return (pred.join(truth, "row_id")
            .groupBy("k", "fold").agg(F.avg((F.col("predicted") == F.col("truth")).cast("double")).alias("accuracy"))
            .select(F.col("k").cast("int"), F.col("fold").cast("int"), "accuracy"))


# --- jobs over a folder of tables --------------------------------------------------------

def _checkins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "checkins")


def checkin_box(spark: SparkSession, root: str) -> DataFrame:
    return box(_checkins(spark, root))


def checkin_time_features(spark: SparkSession, root: str) -> DataFrame:
    return with_calendar(_checkins(spark, root)).select("row_id", "day", "hour", "weekday")


def checkin_model_rows(spark: SparkSession, root: str) -> DataFrame:
    return model_rows(_checkins(spark, root))


def checkin_standard_scale(spark: SparkSession, root: str) -> DataFrame:
    df = _checkins(spark, root)
    stats = fit_standard(df, NUMERIC)
    return df.select("row_id", *[stats.scale(c).alias(c) for c in NUMERIC])


def checkin_minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    return minmax_scale(_checkins(spark, root), NUMERIC).select("row_id", *NUMERIC)


def checkin_knn_predict(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Fixed split: test rows have row_id mod 4 = 0."""
    rows = model_rows(_checkins(spark, root))
    test = rows.where(F.pmod(F.col("row_id"), F.lit(4)) == 0)
    train = rows.where(F.pmod(F.col("row_id"), F.lit(4)) != 0)
    return knn_predict(rows, test, train, k)


def checkin_knn_grid(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """5-fold cross-validated accuracy for k in 3, 5, 10, standardised on all rows."""
    rows = stratified_folds(model_rows(_checkins(spark, root)), ["row_id"], "place_id", 5, seed)
    rows = materialize(rows, "checkin-rows")
    return cv_accuracy(rows, fit_standard(rows, FEATURES))


def checkin_place_prediction(spark: SparkSession, root: str, seed: int = SEED, report_dir: str | None = None) -> DataFrame:
    """Whole job: 25% seeded holdout, scaler fitted on the training part, 5-fold
    stratified search over k, refit with the chosen k and holdout accuracy. The accuracy
    of every k on every fold is written to ``fold_accuracy`` in ``report_dir``."""
    rows = materialize(model_rows(_checkins(spark, root)), "checkin-rows")  # read twice by the split
    rows = materialize(holdout_split(rows, ["row_id"], seed), "checkin-split")
    train = stratified_folds(rows.where(~F.col("in_test")), ["row_id"], "place_id", 5, seed)
    train = materialize(train, "checkin-train")
    test = rows.where(F.col("in_test"))
    stats = fit_standard(train, FEATURES)
    report = f"{report_dir or fresh_dir(spark, 'checkin-report')}/fold_accuracy"
    cv_accuracy(train, stats).write.parquet(report)
    folds = spark.read.parquet(report)
    # Rounded, so that sums in another order don't break ties.
    means = {r["k"]: r["m"] for r in folds.groupBy("k").agg(F.round(F.avg("accuracy"), 12).alias("m")).collect()}
    best = min(KS, key=lambda k: (-(means.get(k) or 0.0), k))
    q = test.select("row_id", _vector(stats).alias("v"))
    r = train.select("row_id", "place_id", _vector(stats).alias("v"))
    pred = vote(nearest_by_cells(q, r, "row_id", "row_id", "place_id", "v", best), "row_id", "place_id", [best])
    acc = (test.select("row_id", "place_id").join(pred, "row_id", "left")
           .agg(F.avg((F.col("predicted") == F.col("place_id")).cast("double"))).first()[0])
    out = [(int(k), float(means.get(k) or 0.0), k == best, float(acc or 0.0) if k == best else None) for k in KS]
    return spark.createDataFrame(out, "k int, cv_accuracy double, chosen boolean, test_accuracy double")


def checkin_knn_approx(spark: SparkSession, root: str, k: int = 5, cell_km: float = 0.25,
                       seed: int = SEED) -> DataFrame:
    """Approximate neighbour prediction over the whole map.

    A seeded 25% of check-ins is predicted from the rest. Candidates are limited to
    training rows in the 3 x 3 grid cells around the query's cell (cell side
    ``cell_km``); within those, the k nearest by the standardised features vote.
    Where those cells hold fewer than k training rows, the check-in's exact neighbours
    on the whole map vote. Returns ``(row_id, place_id, predicted)``.
    """
    rows = materialize(holdout_split(with_calendar(_checkins(spark, root)), ["row_id"], seed), "checkin-split")
    train, test = rows.where(~F.col("in_test")), rows.where(F.col("in_test"))
    stats = fit_standard(train, FEATURES)
    # The vectors begin with x and y, so these limit the search to the 3 x 3 grid cells.
    around = F.array(*[stats.scale(c, (F.floor(F.col(c) / cell_km) + shift) * cell_km) for shift in (-1, 2) for c in ("x", "y")])
    q = test.select("row_id", _vector(stats).alias("v"), around.alias("around"))
    r = train.select("row_id", "place_id", _vector(stats).alias("v"))
    nb = materialize(nearest_by_cells(q, r, "row_id", "row_id", "place_id", "v", k, box="around"), "near-cells")
    served = nb.where(F.col("rank") == k).select("row_id")
    alone = materialize(test.select("row_id", _vector(stats).alias("v")).join(served, "row_id", "left_anti"), "alone")
    if not alone.isEmpty():
        exact = nearest_by_cells(alone, r, "row_id", "row_id", "place_id", "v", k)
        nb = nb.join(alone, "row_id", "left_anti").unionByName(exact)
    pred = vote(nb, "row_id", "place_id", [k]).drop("k")
    return test.select("row_id", "place_id").join(pred, "row_id", "left")
