import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabml.plans import credit, embeddings
from tabml.sources.tables import read_table, table_path
from tests.oracle import canon


def _as_csv(spark, src: str, names: list[str]) -> str:
    """Copy tables of ``src`` to a new folder as CSV with a header; array
    columns become JSON lists."""
    out = tempfile.mkdtemp(prefix="tabml-csv-")
    for name in names:
        df = spark.read.parquet(table_path(src, name))
        df = df.select(*[F.to_json(F.col(f.name).cast("array<double>")).alias(f.name)
                         if f.dataType.typeName() == "array" else F.col(f.name) for f in df.schema.fields])
        df.write.option("header", True).option("escape", '"').csv(table_path(out, name, "csv"))
    return out


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_csv_tables_read_like_parquet(spark, tables, request):
    root = request.getfixturevalue(tables)
    names = ["credit_users", "credit_orders", "credit_loans", "page_clicks", "loan_totals", "embeddings"]
    csv_root = _as_csv(spark, root, names)
    assert not os.path.exists(table_path(csv_root, "credit_users"))
    for name in names:
        a, b = read_table(spark, root, name), read_table(spark, csv_root, name)
        assert a.schema == b.schema
        assert canon(a.collect()) == canon(b.collect())
    a = credit.credit_user_features(spark, root)
    b = credit.credit_user_features(spark, csv_root)
    assert canon(a.collect()) == canon(b.collect())
    a = embeddings.segment_silhouette(spark, root)
    b = embeddings.segment_silhouette(spark, csv_root)
    assert canon(a.collect()) == canon(b.collect())
