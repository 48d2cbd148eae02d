"""Published tables can be queried by name and expose row count and column statistics to the query planner."""

import pytest
from pyspark.sql import DataFrame

from closebell import Store, Warehouse
from closebell.plans import facts, maintenance
from closebell.plans.sql_tables import publish_sql_tables
from closebell.schemas import FACTS, PRICE_LINES, SECTORS
from closebell.sources.literals import create_literal_df
from closebell.sources.sql_catalog import get_planner_statistics
from tests.support import (
    TODAY,
    collect_sorted_rows,
    fact,
    make_price_row,
    stock,
    write_tables,
)


@pytest.fixture
def session(spark):
    """Return a new session per test, because publishing changes the current database and planner settings."""
    return spark.newSession()


def get_estimated_row_count(df: DataFrame) -> int:
    return get_planner_statistics(df)["price_key"].planner_rows


def test_catalog_tables_and_statistics_refresh_once_per_job(session, tmp_path, caplog):
    existing_facts = [
        fact(key, 1, date_key)
        for key, date_key in enumerate(
            [20200102, 20240102, 20240102, 20240103, 20240104, 20250102]
        )
    ]
    store_dir = write_tables(
        tmp_path / "it's 100% new",
        dim_stock=[stock(1, "AAA")],
        fact_stock_prices=existing_facts,
    )
    store = Store(session, store_dir)
    publish_sql_tables(store)
    upsert_rows = [
        make_price_row(1, "AAA", "2024-01-03", volume="7"),
        make_price_row(2, "AAA", "2026-01-02"),
    ]
    jobs = [
        lambda: maintenance.lay_out_facts(store),
        lambda: facts.upsert_bars(
            store, create_literal_df(session, PRICE_LINES.ddl, upsert_rows)
        ),
        lambda: maintenance.run_maintenance(
            Store(session, store.root), TODAY, clean=True, skip_summaries=True
        ),
    ]
    for job, expected_count in zip(jobs, (6, 7, 5)):
        caplog.clear()
        with caplog.at_level("INFO", "closebell.plans.sql_tables"):
            job()
        assert caplog.text.count("fresh statistics") == 1
        published_df = session.table(FACTS.name)
        assert collect_sorted_rows(published_df, *FACTS.columns) == collect_sorted_rows(
            Warehouse.open(session, store.root).facts, *FACTS.columns
        )
        assert get_estimated_row_count(published_df) == expected_count
    assert get_planner_statistics(published_df)["date_key"].min_value == 20240102
    assert (
        len(
            session.sql(
                "select * from fact_stock_prices where year = 2025"
            ).inputFiles()
        )
        == 1
    )


def test_publish_does_not_overwrite_table_created_elsewhere(session, tmp_path):
    session.sql("create database taken")
    session.range(3).write.saveAsTable(f"taken.{SECTORS.name}")
    with pytest.raises(FileExistsError, match=SECTORS.name):
        publish_sql_tables(Store(session, write_tables(tmp_path)), "taken")
    assert session.table(f"taken.{SECTORS.name}").count() == 3
