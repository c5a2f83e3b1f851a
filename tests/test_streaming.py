import pytest
from pyspark.sql import functions as F

from tabml.plans import reference_sql
from tabml.sources.tables import read_table
from tabml.streaming import counts
from tests.oracle import assert_same

CASES = [
    (counts.click_stream_features, "monthly_clicks"),
    (counts.loan_stream_monthly, "monthly_loans"),
    (counts.user_aisle_stream_counts, "user_aisle_counts"),
    (counts.checkin_place_stream_counts, "place_checkin_counts"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stream_equals_batch(spark, job, sql, tables, request):
    root = request.getfixturevalue(tables)
    assert_same(job(spark, root), reference_sql(sql), root)


def test_resume_after_stop_counts_each_row_once(spark, sf001, tmp_path):
    """Loans arrive as three files; the stream stops after the first and resumes."""
    loans = read_table(spark, sf001, "credit_loans")
    parts = loans.randomSplit([1.0, 1.0, 1.0], seed=3)
    src = tmp_path / "incoming"
    result, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")

    def arrive(i):
        parts[i].coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        f = next((tmp_path / f"part{i}").glob("part-*.parquet"))
        src.mkdir(exist_ok=True)
        f.rename(src / f"credit_loans-{i}.parquet")

    def run():
        counts.run_additive(spark, str(src), "credit_loans", "credit_loans-*.parquet", result, ckpt,
                            counts.loan_summary, ["uid", "month"], files_per_batch=1)

    arrive(0)
    run()
    arrive(1)
    arrive(2)
    run()
    run()
    from tabml.sources.versioned import read_version
    got = read_version(spark, result, counts.LOAN_MONTHLY)
    want = counts.loan_summary(loans)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_stream_reads_a_folder_of_parts_like_one_file(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/page_clicks.parquet").repartition(5).write.parquet(str(tmp_path / "page_clicks.parquet"))
    whole = sorted(map(tuple, counts.click_stream_features(spark, sf0001).collect()))
    parts = sorted(map(tuple, counts.click_stream_features(spark, str(tmp_path), files_per_batch=2).collect()))
    assert whole and parts == whole
