"""Tumour diagnosis: cleaning of raw cytology scores, variance screening,
principal components and a regularised logistic classifier.

Raw samples arrive as a headerless file with ``?`` for a missing score. The
cleaned table types every score as an integer and drops incomplete rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.decomposition import fit_pca, vector_of
from tabml.operators.linear import LinearModel, fit_logistic
from tabml.operators.metrics import classification_report
from tabml.operators.ranking import holdout_split
from tabml.operators.scaling import fit_standard
from tabml.session import fresh_dir, materialize
from tabml.sources.tables import SCHEMAS, TUMOUR_SCORES, read_table

SEED = 699
BENIGN, MALIGNANT = 2, 4
CLASS_NAMES = {BENIGN: "benign", MALIGNANT: "malignant"}
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def read_headerless_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw samples from a CSV without header, columns named and typed as declared
    (scores that may hold ``?`` are read as text)."""
    ddl = ", ".join(f"`{c}` {'string' if c == 'bare_nuclei' else t}" for c, t in SCHEMAS["tumour_samples"])
    return spark.read.schema(ddl).option("header", False).csv(path)


def clean(raw: DataFrame) -> DataFrame:
    """Rows where every column is present and every score reads as an integer
    after trimming; ``?`` counts as missing. Repeated rows stay repeated."""
    cols = [c for c, _ in SCHEMAS["tumour_samples"]]
    exprs, ok = [], F.lit(True)
    for c in cols:
        text = F.trim(F.col(c).cast("string"))
        good = text.isNotNull() & text.rlike(INTEGER_TEXT)
        ok = ok & good
        t = "bigint" if c == "sample_code" else "int"
        exprs.append(F.when(good, text.try_cast(t)).alias(c))
    typed = raw.select(*exprs, ok.alias("_ok"))
    keep = F.col("_ok")
    for c in cols:
        keep = keep & F.col(c).isNotNull()
    return typed.where(keep).drop("_ok")


def variance_screen(df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Population variance of each score; kept when above ``threshold``. A column
    whose minimum equals its maximum has variance exactly 0."""
    row = df.agg(*[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(TUMOUR_SCORES)],
                 *[(F.min(c) == F.max(c)).alias(f"k{i}") for i, c in enumerate(TUMOUR_SCORES)]).first()
    out = []
    for i, c in enumerate(TUMOUR_SCORES):
        v = 0.0 if row[f"k{i}"] or row[f"v{i}"] is None else float(row[f"v{i}"])
        out.append((c, v, v > threshold))
    return df.sparkSession.createDataFrame(out, "feature string, variance double, kept boolean")


def components(df: DataFrame, variance: float = 0.9) -> DataFrame:
    fit = fit_pca(df.select(vector_of(TUMOUR_SCORES).alias("v")), "v", variance)
    rows = [(i + 1, float(fit.shares[i]), [float(x) for x in fit.loadings[i]]) for i in range(fit.k)]
    return df.sparkSession.createDataFrame(rows, "component int, share double, loadings array<double>")


def fit_diagnosis(train: DataFrame, c: float = 1.0) -> LinearModel:
    """Scaler and logistic model fitted on ``train`` (malignant is positive)."""
    return fit_logistic(train, TUMOUR_SCORES, F.col("tumour_class") == MALIGNANT,
                        fit_standard(train, TUMOUR_SCORES), c)


def score(model: LinearModel, df: DataFrame) -> DataFrame:
    p = model.predict()
    return df.select("sample_code", p.alias("probability"),
                     F.when(p > 0.5, F.lit(MALIGNANT)).otherwise(F.lit(BENIGN)).alias("predicted"),
                     "tumour_class")


def diagnosis_report(raw: DataFrame, seed: int = SEED) -> DataFrame:
    """Clean, split 75/25, fit on the training part, report on the holdout."""
    rows = clean(raw).withColumn("_row", F.xxhash64(*[F.col(c) for c, _ in SCHEMAS["tumour_samples"]]))
    split = materialize(holdout_split(rows, ["_row"], seed), "tumour-split")
    model = fit_diagnosis(split.where(~F.col("in_test")))
    pred = score(model, split.where(F.col("in_test")))
    return classification_report(pred, "tumour_class", "predicted", CLASS_NAMES, [BENIGN, MALIGNANT])


def cross_fitted(rows: DataFrame, folds: int = 5) -> DataFrame:
    """Every clean sample's ``probability`` of malignancy, by a model that hasn't seen its fold. Samples
    with the same code share a fold."""
    rows = materialize(rows.withColumn("_fold", F.pmod("sample_code", F.lit(folds))), "tumour-folds")
    return reduce(DataFrame.unionByName, [
        score(fit_diagnosis(rows.where(F.col("_fold") != f)), rows.where(F.col("_fold") == f)) for f in range(folds)])


def recall_curve(scored: DataFrame) -> DataFrame:
    """Missed malignant samples and false alarms at every cut-off from 1 to 99 percent."""
    cutoffs = F.sequence(F.lit(1), F.lit(99))
    # A sample is flagged at all cut-offs below its probability, so their number says which.
    flagged_at = F.size(F.filter(cutoffs, lambda c: F.col("probability") > c / F.lit(100.0)))
    counts = (scored.groupBy(flagged_at.alias("cuts")).agg(F.count_if(F.col("tumour_class") == MALIGNANT).alias("malignant"),
                                                           F.count_if(F.col("tumour_class") == BENIGN).alias("benign")))
    counts = counts.select("*", F.explode(cutoffs).alias("cutoff"))  # 100 rows at most before this
    flagged = F.col("cuts") >= F.col("cutoff")

    def total(column: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0))

    caught, alarms = total("malignant", flagged), total("benign", flagged)
    return counts.groupBy("cutoff").agg(
        total("malignant", ~flagged).alias("missed"), alarms.alias("false_alarms"),
        F.coalesce(F.try_divide(caught, F.sum("malignant")), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(caught, caught + alarms), F.lit(0.0)).alias("precision"))


def diagnosis_from_csv(spark: SparkSession, path: str, seed: int = SEED) -> DataFrame:
    """Whole job from the raw headerless file."""
    return diagnosis_report(read_headerless_csv(spark, path), seed)


# --- jobs over a folder of tables --------------------------------------------------------

def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean(read_table(spark, root, "tumour_samples"))


def tumour_clean(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root)


def tumour_variance_select(spark: SparkSession, root: str) -> DataFrame:
    return variance_screen(_clean(spark, root))


def tumour_pca(spark: SparkSession, root: str) -> DataFrame:
    return components(_clean(spark, root))


def tumour_logistic_fit(spark: SparkSession, root: str) -> DataFrame:
    rows = _clean(spark, root)
    model = fit_diagnosis(rows)
    return spark.createDataFrame(model.weight_rows(), "name string, weight double")


def diagnosis_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    """What each probability cut-off of the diagnosis misses, and how many false alarms it costs."""
    return recall_curve(cross_fitted(_clean(spark, root)))


def diagnosis_model_reload(spark: SparkSession, root: str, seed: int = SEED,
                           model_path: str | None = None) -> DataFrame:
    """Fit the diagnosis model on the training part, save it with its scaler,
    reload it and score every clean sample."""
    rows = _clean(spark, root)
    keyed = rows.withColumn("_row", F.xxhash64(*rows.columns))
    split = holdout_split(keyed, ["_row"], seed)
    model = fit_diagnosis(split.where(~F.col("in_test")))
    model_path = model_path or fresh_dir(spark, "diagnosis-model")
    model.save(spark, model_path)
    return score(LinearModel.load(spark, model_path), rows).drop("tumour_class")
