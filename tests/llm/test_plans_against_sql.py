"""Tests that corpus plans expressible in SQL match their equivalent DuckDB queries."""

import duckdb
import pytest

from fantally.llm import plans, plans_sql
from tests.llm.test_url_filter import EDGE_CASE_URLS
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def pages_dir(spark, sample_dir, tmp_path_factory):
    """Write the sample pages plus synthetic pages with edge-case URLs and duplicate payloads."""
    urls = [
        *EDGE_CASE_URLS,
        "x://EXAMPLE.org/es/",
        "x://myexample.org/es/",
        "x://example.org/en/",
    ]
    payloads = [None, "", "é" * 500, "x" * 999]
    edge_case_rows = [(-1 - i, url, payloads[i % 4]) for i, url in enumerate(urls)]
    pages_df = plans.read_table(spark, sample_dir, "pages")
    output_dir = tmp_path_factory.mktemp("pages")
    pages_df.union(
        make_df(spark, edge_case_rows, pages_df.schema.toDDL())
    ).write.parquet(f"{output_dir}/pages.parquet")
    return str(output_dir)


@pytest.mark.parametrize("plan", [plans.url_verdicts, plans.archived_pages])
def test_plan_matches_duckdb_query(spark, pages_dir, plan):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{pages_dir}/pages.parquet/*.parquet'")
        expected = conn.sql(getattr(plans_sql, plan.__name__.upper())).to_arrow_table()
    actual = plan(spark, pages_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
