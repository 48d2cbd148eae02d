"""Helpers for building small test tables and comparing results."""

import importlib
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from closebell import Store, schemas
from closebell.functions.dates import OPEN_END_DATE
from closebell.operators.staging import QUOTE_FIELDS
from closebell.queries.catalog import QUERIES

TODAY = date(2026, 5, 5)
_WIDE_QUOTE_DDL = f"struct<{', '.join(f'{name}: double' for name in QUOTE_FIELDS)}>"
WIDE_QUOTES_SCHEMA = schemas.TableSchema(
    schemas.WIDE_QUOTE_FEED,
    {
        "download_id": "bigint",
        "quote_date": "date",
        "fetched_at": schemas.TIMESTAMP_TYPE,
    }
    | dict.fromkeys(("hot", "aaa", "date", "idle"), _WIDE_QUOTE_DDL),
)
INPUT_TABLES = (
    *schemas.INPUTS,
    WIDE_QUOTES_SCHEMA,
    *schemas.STAR_TABLES,
    schemas.RUN_LOG,
    schemas.QUARANTINE_ARCHIVE,
)

_QUOTE_ARROW_TYPE = pa.struct(
    [("ticker", pa.string()), *((name, pa.float64()) for name in QUOTE_FIELDS)]
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    schemas.TIMESTAMP_TYPE: pa.timestamp("us"),
    schemas.PRICE_TYPE: pa.decimal128(12, 4),
    schemas.PERCENT_TYPE: pa.decimal128(8, 4),
    schemas.QUOTE_FEED.columns["quotes"]: pa.list_(_QUOTE_ARROW_TYPE),
    _WIDE_QUOTE_DDL: pa.struct(list(_QUOTE_ARROW_TYPE)[1:]),
}


def write_rows(
    path: Path, schema: schemas.TableSchema, rows: Iterable[Mapping]
) -> None:
    """Write rows to a single Parquet file. Omitted columns are null; decimal columns accept numbers or strings."""
    decimal_columns = {
        name
        for name, data_type in schema.columns.items()
        if data_type.startswith("decimal")
    }
    typed_rows = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    fields = [
        (name, _ARROW_TYPES[data_type]) for name, data_type in schema.columns.items()
    ]
    pq.write_table(pa.Table.from_pylist(typed_rows, pa.schema(fields)), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``data_dir`` and return its path. Omitted tables are written empty."""
    assert set(tables) <= {schema.name for schema in INPUT_TABLES}
    for schema in INPUT_TABLES:
        write_rows(
            data_dir / f"{schema.name}.parquet", schema, tables.get(schema.name, ())
        )
    return str(data_dir)


def stock(stock_key: int, symbol: str, **overrides) -> dict:
    """Build a stock dimension row that defaults to a current SCD Type 2 record at version 1."""
    return {
        "stock_key": stock_key,
        "symbol": symbol,
        "company_name": f"{symbol} Inc.",
        **dict.fromkeys(schemas.LOOKUP_KEYS, 1),
        "market_cap_tier": "Unknown",
        "effective_from": date(2021, 5, 6),
        "effective_to": OPEN_END_DATE,
        "is_current": True,
        "version": 1,
        **overrides,
    }


def fact(price_key: int, stock_key: int, date_key: int, **overrides) -> dict:
    """Build a fact row whose defaults pass all data quality rules."""
    return {
        "price_key": price_key,
        "stock_key": stock_key,
        "date_key": date_key,
        **dict.fromkeys(schemas.LOOKUP_KEYS, 1),
        **dict(zip(schemas.MEASURES, (10, 12, 9, 11, 11, 1000, 1, 10, 3))),
        **overrides,
    }


def make_price_row(
    line_id: int, symbol: str | None, date_str: str | None, **overrides
) -> dict:
    """Build a valid raw price row with the same measures as :func:`fact`."""
    return {
        "line_id": line_id,
        "landed_at": datetime(2026, 5, 5, 18),
        "symbol": symbol,
        "date": date_str,
        **dict(zip(schemas.MEASURE_COLUMN_MAP, "10 12 9 11 11 1000 1 10 3".split())),
        **overrides,
    }


def make_company_row(
    row_id: int, symbol: str | None, snapshot_date: date, **overrides
) -> dict:
    """Build a company snapshot row with the same default company name as :func:`stock`."""
    return (
        dict(
            row_id=row_id,
            snapshot_date=snapshot_date,
            symbol=symbol,
            company_name=f"{symbol} Inc.",
        )
        | overrides
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order. Decimals become strings so expected values show their scale."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(f"{value:f}" if isinstance(value, Decimal) else value for value in row)
        for row in selected_df.collect()
    ]


def sort_rows(values: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically. Floats are rounded and compared last so numerical noise doesn't affect the order."""

    def sort_key(row: tuple) -> tuple:
        floats = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
        return (
            repr(["" if isinstance(value, float) else value for value in row]),
            floats,
            repr(row),
        )

    return sorted(map(tuple, values), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows like :func:`rows` and sort them for order-insensitive comparison."""
    return sort_rows(rows(df, *columns))


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for schema in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{schema.name}.parquet").create_view(
                schema.name
            )
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(name: str) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, tolerance: float = 0
) -> None:
    """Assert that ``result_df`` matches the SQL result on its columns. Check row order if it ends in ORDER BY."""
    expected_table = run_duckdb_query(data_dir, sql)
    expected = list(zip(*(column.to_pylist() for column in expected_table.columns)))
    actual = [
        tuple(row) for row in result_df.select(*expected_table.column_names).collect()
    ]
    if not re.search(r"order by (?:[^()]|\([^()]*\))*$", sql):
        expected = sort_rows(expected)
        actual = sort_rows(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == (
            approx_row(expected_row, tolerance) if tolerance else expected_row
        )


def approx_row(row: Iterable, tolerance: float = 1e-9) -> tuple:
    """Wrap the row's floats in ``pytest.approx`` so they compare equal within ``tolerance``."""
    return tuple(
        (
            pytest.approx(value, tolerance, tolerance)
            if isinstance(value, float)
            else value
        )
        for value in row
    )


@contextmanager
def settings(spark, values: Mapping[str, object]):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def work_done(spark):
    """Yield a counter that, on exit, holds the input (``read``) and shuffle write (``shuffled``) record counts."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setJobGroup(job_group, "measured by a test")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = set()
    for job_id in tracker.getJobIdsForGroup(job_group):
        planned_ids = list(tracker.getJobInfo(job_id).stageIds)
        retained_ids = [
            stage_id for stage_id in planned_ids if tracker.getStageInfo(stage_id)
        ]
        # Long sessions evict skipped stages first, even recent ones. They did no work; all others must be retained.
        assert (
            len(planned_ids) - len(retained_ids)
            <= jvm_sc.statusStore().job(job_id).numSkippedStages()
        )
        stage_ids.update(retained_ids)
    for stage_id in stage_ids:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


@contextmanager
def failing_write(table: str):
    """Patch ``Store.write`` to fail for ``table`` and assert that the block raises that error."""
    original_write = Store.write

    def mock_write(store, name, *args, **kwargs):
        if name == table:
            raise OSError("disk full")
        return original_write(store, name, *args, **kwargs)

    with patch.object(Store, "write", mock_write), pytest.raises(
        Exception, match="disk full"
    ):
        yield


# Force large-data query plans on small tables: disable broadcast joins and keep shuffles spread over several tasks.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 256,
    "spark.sql.shuffle.partitions": 5,
}
