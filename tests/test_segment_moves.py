import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabml.plans.segment_moves import PurchaseSegments, customer_segment_moves, halve_orders, segment_moves
from tabml.sources.tables import read_table

COUNTS = "user_id long, order_id long, order_number int, aisle string, n long"


def _orders(root):
    t = {n: pd.read_parquet(f"{root}/{n}.parquet") for n in ("basket_lines", "shop_products", "basket_orders", "aisles")}
    lines = (t["basket_lines"][["order_id", "product_id"]].merge(t["shop_products"][["product_id", "aisle_id"]])
             .merge(t["aisles"][["aisle_id", "aisle"]]).merge(t["basket_orders"][["order_id", "user_id", "order_number"]]))
    return lines.sort_values(["user_id", "order_number", "order_id"])


def _halves(lines):
    orders = lines[["user_id", "order_id"]].drop_duplicates()
    orders["place"] = orders.groupby("user_id").cumcount()
    orders["orders"] = orders.groupby("user_id").order_id.transform("size")
    orders = orders[orders.orders > 1]
    lines = lines.merge(orders)
    early = lines.place < np.ceil(lines.orders / 2)
    wide = [part.pivot_table(index="user_id", columns="aisle", values="place", aggfunc="size", fill_value=0)
            for part in (lines[early], lines[~early])]
    n = orders.groupby("user_id").orders.first()
    scale = np.ceil(n / 2) / (n // 2)
    return wide[0].sort_index(axis=1), wide[1].reindex(columns=sorted(wide[0].columns), fill_value=0).mul(scale, axis=0)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_numpy(spark, tables, request, tmp_path):
    root = request.getfixturevalue(tables)
    got = customer_segment_moves(spark, root, str(tmp_path / "out")).toPandas().set_index("user_id").sort_index()
    early, late = _halves(_orders(root))
    assert list(got.index) == list(early.index) == list(late.index)
    x = early.to_numpy(float)
    values, vectors = np.linalg.eigh(np.cov(x.T))
    shares = np.cumsum(values[::-1]) / values.sum()
    kept = vectors[:, ::-1][:, :int(np.searchsorted(shares, 0.9, side="right")) + 1]
    scores, later = (x - x.mean(0)) @ kept, (late.to_numpy(float) - x.mean(0)) @ kept
    np.testing.assert_allclose(got["shift"], np.linalg.norm(scores - later, axis=1), atol=1e-6)
    means = np.array([scores[got.before == c].mean(0) for c in range(4)])
    for column, rows in (("before", scores), ("after", later)):
        d = np.linalg.norm(rows[:, None] - means[None], axis=2)
        assert (d[np.arange(len(d)), got[column]] <= d.min(1) + 1e-9).all()
    sizes = spark.read.parquet(str(tmp_path / "out/sizes")).collect()
    assert [r.before for r in sizes] == sorted((r.before for r in sizes), reverse=True)
    assert {r.segment: (r.before, r.after) for r in sizes} == {
        c: ((got.before == c).sum(), (got.after == c).sum()) for c in range(4)}


def test_later_orders_never_change_the_first_segment(spark, sf001, tmp_path):
    counts = (read_table(spark, sf001, "basket_lines").join(read_table(spark, sf001, "basket_orders"), "order_id")
              .groupBy("user_id", "order_id", "order_number", F.concat(F.lit("a"), F.col("product_id") % 9).alias("aisle"))
              .agg(F.count("*").alias("n")))
    late = halve_orders(counts)
    changed = late.select("user_id", "order_id", "order_number", F.when(F.col("early"), F.col("aisle")).otherwise("a3").alias("aisle"),
                          F.when(F.col("early"), F.col("n")).otherwise(F.col("n") * 50).alias("n"))
    a = {r.user_id: r for r in segment_moves(counts, str(tmp_path / "a")).collect()}
    b = {r.user_id: r for r in segment_moves(changed.repartition(3), str(tmp_path / "b")).collect()}
    assert {u: r.before for u, r in a.items()} == {u: r.before for u, r in b.items()}
    assert any(r.after != b[u].after for u, r in a.items())


def test_small_cases(spark, tmp_path):
    rows = [(1, 10, 1, "tea", 4), (1, 11, 1, "tea", 2), (1, 12, 2, "rice", 3),  # two early orders tie by number
            (2, 20, 1, "rice", 6), (2, 21, 2, "new aisle", 5),
            (3, 30, 1, "tea", 99)]  # a single order
    counts = spark.createDataFrame(rows, COUNTS)
    got = {r.user_id: r for r in segment_moves(counts, str(tmp_path / "m")).collect()}
    assert set(got) == {1, 2} and {r.before for r in got.values()} == {0, 1}
    model = PurchaseSegments.load(spark, str(tmp_path / "m"))
    assert model.aisles == ["rice", "tea"] and model.means.tolist() == [3, 3] and len(model.centres) == 2
    assert got[1].after == got[2].before  # from tea to rice
    assert got[1]["shift"] == pytest.approx(12 / 2 ** 0.5)  # (0, 6) to (6, 0) along (1, -1)
    assert segment_moves(counts.where("user_id = 3"), str(tmp_path / "none")).collect() == []


def test_profiles_are_built_once_before_they_are_placed(spark, tmp_path):
    rows = [(u, 10 * u + o, o, f"a{(u + o) % 5}", u + o) for u in range(1, 9) for o in range(4)]
    moves = segment_moves(spark.createDataFrame(rows, COUNTS), str(tmp_path / "m"))
    plan = moves._jdf.queryExecution().optimizedPlan().toString()
    assert "zip_with" not in plan and "MapInArrow" in plan  # distances as expressions repeat the sums of every profile
