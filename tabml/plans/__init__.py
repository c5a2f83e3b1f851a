"""End-to-end jobs. Each job function takes a SparkSession and the folder holding
the input tables, and returns its result as a DataFrame."""

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``: a DuckDB statement stating what a job returns,
    used to test the job."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
