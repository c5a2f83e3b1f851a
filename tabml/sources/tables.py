"""Declared schemas of the raw tables and a typed reader.

Every job reads its inputs through :func:`read_table`, which projects and casts
to the declared types so that a file written with a wider or narrower type still
yields the schema the jobs were written against. Casts use ``try_cast`` so that a
malformed value becomes NULL instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of each raw table, in file order.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "credit_users": [("uid", "bigint"), ("age", "int"), ("sex", "int"),
                     ("active_date", "string"), ("limit", "double")],
    "credit_orders": [("uid", "bigint"), ("buy_time", "string"), ("price", "double"),
                      ("qty", "int"), ("cate_id", "int"), ("discount", "double")],
    "credit_loans": [("uid", "bigint"), ("loan_time", "string"), ("loan_amount", "double"),
                     ("plannum", "int")],
    "page_clicks": [("uid", "bigint"), ("click_time", "string"), ("pid", "int"), ("param", "int")],
    "loan_totals": [("uid", "bigint"), ("month", "string"), ("loan_sum", "double")],
    "aisles": [("aisle_id", "bigint"), ("aisle", "string")],
    "shop_products": [("product_id", "bigint"), ("product_name", "string"),
                      ("aisle_id", "bigint"), ("department_id", "int")],
    "basket_orders": [("order_id", "bigint"), ("user_id", "bigint"), ("eval_set", "string"),
                      ("order_number", "int"), ("order_dow", "int"), ("order_hour_of_day", "int"),
                      ("days_since_prior_order", "double")],
    "basket_lines": [("order_id", "bigint"), ("product_id", "bigint"),
                     ("add_to_cart_order", "int"), ("reordered", "int")],
    "checkins": [("row_id", "bigint"), ("x", "double"), ("y", "double"), ("accuracy", "int"),
                 ("time", "bigint"), ("place_id", "bigint")],
    "passengers": [("PassengerId", "bigint"), ("Survived", "int"), ("Pclass", "int"),
                   ("Name", "string"), ("Sex", "string"), ("Age", "double"), ("SibSp", "int"),
                   ("Parch", "int"), ("Ticket", "string"), ("Fare", "double"),
                   ("Cabin", "string"), ("Embarked", "string")],
    "tumour_samples": [("sample_code", "bigint"), ("clump_thickness", "int"),
                       ("cell_size_uniformity", "int"), ("cell_shape_uniformity", "int"),
                       ("marginal_adhesion", "int"), ("epithelial_cell_size", "int"),
                       ("bare_nuclei", "string"), ("bland_chromatin", "int"),
                       ("normal_nucleoli", "int"), ("mitoses", "int"), ("tumour_class", "int")],
    "documents": [("doc_id", "bigint"), ("text", "string"), ("lang", "string"),
                  ("source", "string"), ("n_chars", "bigint")],
    "unspaced_texts": [("text_id", "bigint"), ("text", "string")],
    "word_lexicon": [("word_id", "bigint"), ("word", "string"), ("freq", "bigint")],
    "embeddings": [("vec_id", "bigint"), ("embedding", "array<double>"), ("label", "int")],
    "lineitem": [("l_orderkey", "bigint"), ("l_partkey", "bigint"), ("l_suppkey", "bigint"),
                 ("l_linenumber", "int"), ("l_quantity", "double"), ("l_extendedprice", "double"),
                 ("l_discount", "double"), ("l_tax", "double"), ("l_returnflag", "string"),
                 ("l_linestatus", "string"), ("l_shipdate", "timestamp_ntz")],
}

# The nine cytology scores of a tumour sample, in file order.
TUMOUR_SCORES = ["clump_thickness", "cell_size_uniformity", "cell_shape_uniformity",
                 "marginal_adhesion", "epithelial_cell_size", "bare_nuclei", "bland_chromatin",
                 "normal_nucleoli", "mitoses"]


def ddl(name: str) -> str:
    """The declared schema of a table as a DDL string."""
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


def typed(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared columns of table ``name``, cast to their types."""
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}

    def cast(c: str, t: str):
        if t != "array<double>":
            return F.col(f"`{c}`").try_cast(t).alias(c)
        if c in text:
            return F.from_json(F.col(c), t).alias(c)
        return F.col(c).cast(t).alias(c)

    return df.select(*[cast(c, t) for c, t in SCHEMAS[name]])


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``: ``<name>.parquet``, or else
    ``<name>.csv`` (a file or folder of CSV files with a header line).

    CSV columns are read as text and cast to the declared types, so no pass is
    spent inferring types and a malformed value becomes NULL. Array columns are
    JSON lists in the text. Files stay splittable, so a quoted value may not hold
    a line break; such tables belong in Parquet.
    """
    from tabml.session import path_exists

    parquet = table_path(root, name)
    csv = table_path(root, name, "csv")
    if not path_exists(spark, parquet) and path_exists(spark, csv):
        raw = spark.read.option("header", True).option("escape", '"').csv(csv)
        return typed(raw, name)
    return typed(spark.read.parquet(parquet), name)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session has cores over
    all cores, hashed by ``keys``, ahead of CPU-heavy row work such as
    tokenising. A scan that already has enough input splits is returned as it
    is, so large inputs pay no extra shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def gather(df: DataFrame, key: str) -> DataFrame:
    """Bring the rows of a scan that share ``key`` together, so that groupings by it, alone or with
    further columns, need no other shuffle. Worth it ahead of work that makes many rows of one, such
    as counting words. There are several partitions for every input split, as each of them grows."""
    partitions = max(df.sparkSession.sparkContext.defaultParallelism, 8 * df.rdd.getNumPartitions())
    return df.repartition(partitions, key)
