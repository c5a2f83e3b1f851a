"""Passenger survival: imputation, one-hot features, folds, a decision tree and
a cross-validated random-forest grid.

Imputation takes one aggregation for the mean age and a value count for the
most frequent port. The one-hot encoder's vocabulary (the distinct values of
the string columns) is its fitted state and is small by nature. Single trees are
MLlib's, on the resulting vectors. The grid takes one forest per fold, whose
parts are the candidates; the folds' fits run as concurrent Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.forests import ForestNodes, fit_forest, forest_nodes, forest_probabilities, nested_hits
from tabml.operators.ranking import holdout_split, stratified_folds
from tabml.operators.trees import node_profile
from tabml.session import checkpoint_root, fresh_dir, materialize
from tabml.sources.tables import read_table

SEED = 1912
TREES = (120, 200, 300, 500, 800, 1200)
DEPTHS = (5, 8, 15, 25, 30)
NUMERIC = ["Age", "Pclass"]
CATEGORICAL = ["Sex", "Embarked"]


def impute(p: DataFrame) -> DataFrame:
    """Missing Age becomes the mean age; missing Embarked the most frequent port
    (ties to the smallest string)."""
    mean_age = p.agg(F.avg("Age")).first()[0]
    top = (p.where(F.col("Embarked").isNotNull()).groupBy("Embarked").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("Embarked")).limit(1).collect())
    port = top[0]["Embarked"] if top else None
    return p.select("PassengerId",
                    F.coalesce(F.col("Age"), F.lit(mean_age).cast("double")).alias("Age"),
                    "Pclass", "Sex",
                    F.coalesce(F.col("Embarked"), F.lit(port).cast("string")).alias("Embarked"),
                    "Survived")


def feature_names(clean: DataFrame) -> list[str]:
    """Model feature names, sorted: numeric columns by name, string columns as
    ``column=value`` for every value that occurs."""
    names = list(NUMERIC)
    for c in CATEGORICAL:
        names += [f"{c}={r[0]}" for r in clean.select(c).where(F.col(c).isNotNull()).distinct().collect()]
    return sorted(names)


def _value(name: str):
    if "=" in name:
        c, v = name.split("=", 1)
        return F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.col(name).cast("double")


def encode_long(clean: DataFrame, names: list[str]) -> DataFrame:
    """One row per passenger and feature name with its value."""
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), _value(n).alias("value")) for n in names])
    return clean.select("PassengerId", F.inline(pairs))


def encode_wide(clean: DataFrame, names: list[str]) -> DataFrame:
    """Add the vector ``features``, in the order of ``names``. Features get no columns of their
    own, as two values may differ in case alone."""
    from pyspark.ml.functions import array_to_vector

    return clean.withColumn("features", array_to_vector(F.array(*[_value(n) for n in names])))


def prepared(spark: SparkSession, root: str, seed: int = SEED) -> tuple[DataFrame, list[str]]:
    """Imputed, encoded passengers with a seeded 25% holdout flag, checkpointed."""
    checkpoint_root(spark)
    clean = impute(read_table(spark, root, "passengers"))
    names = feature_names(clean)
    wide = encode_wide(clean, names).withColumn("label", F.col("Survived").cast("double"))
    return materialize(holdout_split(wide, ["PassengerId"], seed), "passenger-split"), names


def _forest(trees: int, depth: int, seed: int):
    from pyspark.ml.classification import RandomForestClassifier

    return RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt",
                                  bootstrap=True, seed=seed, labelCol="label", featuresCol="features",
                                  maxMemoryInMB=1024, cacheNodeIds=True)


def _fit(train: DataFrame, trees: int, depth: int, seed: int) -> ForestNodes:
    nodes = fit_forest(train, trees, depth, seed)
    if nodes is None:
        spark = train.sparkSession
        nodes = forest_nodes(spark, _forest(trees, depth, seed).fit(train), fresh_dir(spark, "survival-forest"))
    return nodes


def grid_search(train: DataFrame, seed: int = SEED, trees=TREES, depths=DEPTHS, folds: int = 3) -> DataFrame:
    """Fold accuracy of every (trees, depth) candidate on ``train``, stratified
    folds by survival. Returns ``(trees, depth, fold, accuracy)``.

    Each fold takes one fit, of the largest and deepest forest; the other candidates
    are parts of it (see :mod:`tabml.operators.forests`)."""
    spark = train.sparkSession
    data = materialize(stratified_folds(train, ["PassengerId"], "Survived", folds, seed), "passenger-folds")

    def run(fold: int) -> list[tuple]:
        nodes = _fit(data.where(F.col("fold") != fold), max(trees), max(depths), seed)
        hits = nested_hits(nodes, data.where(F.col("fold") == fold), trees, depths).collect()
        found = {(r.trees, r.depth): r.hits / r.n for r in hits}
        return [(t, d, fold, found.get((t, d), 0.0)) for t in trees for d in depths]

    with ThreadPoolExecutor(max_workers=folds) as pool:
        rows = [r for part in pool.map(run, range(folds)) for r in part]
    return spark.createDataFrame(rows, "trees int, depth int, fold int, accuracy double")


def mean_accuracies(per_fold: DataFrame) -> DataFrame:
    """Mean and population deviation of each candidate's fold accuracies. Means are
    rounded, so that sums in another order don't break ties."""
    return per_fold.groupBy("trees", "depth").agg(F.round(F.avg("accuracy"), 12).alias("mean_accuracy"),
                                                  F.stddev_pop("accuracy").alias("std_accuracy"))


def best_candidate(per_fold: DataFrame) -> tuple[int, int]:
    """Trees and depth with the best mean accuracy, the smallest forest and then depth on ties."""
    best = mean_accuracies(per_fold).orderBy(F.col("mean_accuracy").desc(), "trees", "depth").first()
    return best.trees, best.depth


def rank_candidates(per_fold: DataFrame) -> DataFrame:
    """Mean and population deviation of the fold accuracies, ranked (1 = best,
    equal means share a rank)."""
    from pyspark.sql import Window

    return mean_accuracies(per_fold).withColumn("rank", F.rank().over(Window.orderBy(F.col("mean_accuracy").desc())).cast("int"))


def _predictions(model, test: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    prob = vector_to_array(F.col("probability"))[1]
    return (model.transform(test)
            .select("PassengerId", F.col("Survived").alias("survived"),
                    (prob > 0.5).cast("int").alias("predicted"), prob.alias("probability")))


# --- jobs over a folder of tables --------------------------------------------------------

def passenger_imputation(spark: SparkSession, root: str) -> DataFrame:
    return impute(read_table(spark, root, "passengers"))


def passenger_features(spark: SparkSession, root: str) -> DataFrame:
    clean = impute(read_table(spark, root, "passengers"))
    return encode_long(clean, feature_names(clean))


def passenger_folds(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    p = read_table(spark, root, "passengers").select("PassengerId", "Survived")
    return stratified_folds(p, ["PassengerId"], "Survived", 3, seed).select("PassengerId", "Survived", "fold")


def _tree(seed: int):
    from pyspark.ml.classification import DecisionTreeClassifier

    return DecisionTreeClassifier(maxDepth=5, impurity="gini", minInstancesPerNode=1, maxBins=256,
                                  seed=seed, labelCol="label", featuresCol="features")


def survival_decision_tree(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    data, _ = prepared(spark, root, seed)
    model = _tree(seed).fit(data.where(~F.col("in_test")))
    return _predictions(model, data.where(F.col("in_test")))


def tree_node_profile(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Per node of the survival tree: named split, training rows reaching it,
    survivors and non-survivors, Gini impurity and prediction."""
    data, names = prepared(spark, root, seed)
    train = data.where(~F.col("in_test"))
    model = _tree(seed).fit(train)
    return node_profile(spark, train, model, names, "Survived", fresh_dir(spark, "survival-tree"))


def forest_grid_search(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    data, _ = prepared(spark, root, seed)
    return rank_candidates(grid_search(data.where(~F.col("in_test")), seed))


def survival_forest(spark: SparkSession, root: str, seed: int = SEED, report_dir: str | None = None) -> DataFrame:
    """Whole job: grid search on the training part, refit of the best candidate
    (first in grid order on ties), holdout predictions. Fold accuracies and the
    holdout accuracy are written to ``report_dir``."""
    data, _ = prepared(spark, root, seed)
    train, test = data.where(~F.col("in_test")), data.where(F.col("in_test"))
    per_fold = grid_search(train, seed)
    report_dir = report_dir or fresh_dir(spark, "survival-forest")
    per_fold.write.parquet(f"{report_dir}/fold_accuracy")
    best = best_candidate(per_fold)
    scored = forest_probabilities(_fit(train, *best, seed), test, best[1])
    pred = materialize(scored.select("PassengerId", F.col("Survived").alias("survived"),
                                     (F.col("probability") > 0.5).cast("int").alias("predicted"), "probability"), "survival-predictions")
    acc = pred.agg(F.avg((F.col("predicted") == F.col("survived")).cast("double"))).first()[0]
    spark.createDataFrame([(best[0], best[1], float(acc or 0.0))], "trees int, depth int, holdout_accuracy double") \
        .write.parquet(f"{report_dir}/holdout")
    return pred
