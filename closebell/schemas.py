"""Schemas and integrity constraints for the vendor feeds, staged files and warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TableSchema:
    """A table's column types and constraints. The first column is the primary key."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    foreign_keys: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def as_text(self) -> "TableSchema":
        """Return a schema with the same columns, all typed as strings."""
        return TableSchema(self.name, dict.fromkeys(self.columns, "string"))

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast the schema's columns in order, followed by ``extra_exprs``. Missing columns are null."""
        input_cols = set(df.columns)
        cast_exprs = [
            f"cast({f'`{name}`' if name in input_cols else 'null'} as {dtype}) as `{name}`"
            for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*cast_exprs, *extra_exprs)


PRICE_TYPE = "decimal(12,4)"
PERCENT_TYPE = "decimal(8,4)"
TIMESTAMP_TYPE = "timestamp_ntz"

# Foreign keys copied from the stock dimension to each fact row at load time.
LOOKUP_KEYS = ("exchange_key", "sector_key", "country_key", "cap_tier_key")
STOCK_KEYS = ("stock_key", *LOOKUP_KEYS)
STOCK_DAY_KEYS = ("stock_key", "date_key")

# Maps each measure column in a price file to its fact table column.
MEASURE_COLUMN_MAP = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "adj_close": "adj_close_price",
    "volume": "volume",
    "price_change": "price_change",
    "daily_return_pct": "daily_return_pct",
    "high_low_spread": "high_low_spread",
}
MEASURES = tuple(MEASURE_COLUMN_MAP.values())
REQUIRED_MEASURES = ("open_price", "high_price", "low_price", "close_price", "volume")

QUOTE_FEED = TableSchema(
    "quote_feed",
    {
        "download_id": "bigint",
        "quote_date": "date",
        "fetched_at": TIMESTAMP_TYPE,
        "quotes": "array<struct<ticker: string, open: double, high: double, low: double, close: double,"
        " adj_close: double, volume: double>>",
    },
)

# Like QUOTE_FEED, but with one struct column per ticker instead of ``quotes``, so the schema comes from the files.
WIDE_QUOTE_FEED = "wide_quote_feed"

PROFILE_FEED = TableSchema(
    "profile_feed",
    {
        "fetch_id": "bigint",
        "symbol": "string",
        "fetched_at": TIMESTAMP_TYPE,
        "payload": "string",
    },
)

STAGED_PRICES = TableSchema(
    "staged_prices",
    {"symbol": "string", "date": "date", **dict.fromkeys(MEASURE_COLUMN_MAP, "double")},
)

STAGED_COMPANIES = TableSchema(
    "staged_companies",
    {
        "symbol": "string",
        "company_name": "string",
        "exchange": "string",
        "currency": "string",
        "country": "string",
        "sector": "string",
        "industry": "string",
        "market_cap": "double",
        "ipo_date": "string",
        "website": "string",
        "employees": "double",
        "description": "string",
    },
)

# Raw staged records as archived on ingestion: a sequential ID, a date or timestamp, and every field as a string.
PRICE_LINES = TableSchema(
    "raw_stock_prices",
    {
        "line_id": "bigint",
        "landed_at": TIMESTAMP_TYPE,
        **STAGED_PRICES.as_text().columns,
    },
)

COMPANY_LINES = TableSchema(
    "company_metadata",
    {"row_id": "bigint", "snapshot_date": "date", **STAGED_COMPANIES.as_text().columns},
)

INDUSTRY_CHANGES = TableSchema(
    "industry_changes",
    {
        "change_id": "bigint",
        "symbol": "string",
        "change_date": "date",
        "new_industry": "string",
    },
)

DATES = TableSchema(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "day": "smallint",
        "month": "smallint",
        "month_name": "string",
        "quarter": "smallint",
        "year": "smallint",
        "day_of_week": "smallint",
        "day_name": "string",
        "is_weekend": "boolean",
        "is_trading_day": "boolean",
        "is_holiday": "boolean",
        "fiscal_quarter": "string",
        "week_of_year": "smallint",
    },
    required=("date_key", "full_date"),
    natural_key=("full_date",),
)

SECTORS = TableSchema(
    "dim_sector",
    {
        "sector_key": "bigint",
        "sector_name": "string",
        "industry_group": "string",
        "description": "string",
        "created_at": TIMESTAMP_TYPE,
    },
    required=("sector_key", "sector_name"),
    natural_key=("sector_name",),
    max_lengths={"sector_name": 100, "industry_group": 150},
)

EXCHANGES = TableSchema(
    "dim_exchange",
    {
        "exchange_key": "bigint",
        "exchange_code": "string",
        "exchange_name": "string",
        "country": "string",
        "timezone": "string",
        "currency": "string",
        "trading_hours": "string",
        "created_at": TIMESTAMP_TYPE,
    },
    required=("exchange_key", "exchange_code", "exchange_name"),
    natural_key=("exchange_code",),
    max_lengths={
        "exchange_code": 20,
        "exchange_name": 150,
        "country": 50,
        "timezone": 50,
        "currency": 10,
        "trading_hours": 50,
    },
)

COUNTRIES = TableSchema(
    "dim_country",
    {
        "country_key": "bigint",
        "country_code": "string",
        "country_name": "string",
        "region": "string",
        "sub_region": "string",
        "currency": "string",
        "market_type": "string",
        "created_at": TIMESTAMP_TYPE,
    },
    required=("country_key", "country_code", "country_name"),
    natural_key=("country_code",),
    max_lengths={
        "country_code": 10,
        "country_name": 100,
        "region": 50,
        "sub_region": 50,
        "currency": 10,
        "market_type": 30,
    },
)

TIERS = TableSchema(
    "dim_market_cap_tier",
    {
        "cap_tier_key": "bigint",
        "tier_name": "string",
        "min_market_cap": "bigint",
        "max_market_cap": "bigint",
        "description": "string",
        "typical_examples": "string",
        "created_at": TIMESTAMP_TYPE,
    },
    required=("cap_tier_key", "tier_name"),
    natural_key=("tier_name",),
    max_lengths={"tier_name": 30, "typical_examples": 200},
)

STOCKS = TableSchema(
    "dim_stock",
    {
        "stock_key": "bigint",
        "symbol": "string",
        "company_name": "string",
        "sector_key": "bigint",
        "exchange_key": "bigint",
        "country_key": "bigint",
        "cap_tier_key": "bigint",
        "industry": "string",
        "market_cap_tier": "string",
        "country": "string",
        "currency": "string",
        "market_cap": "bigint",
        "employees": "int",
        "website": "string",
        "description": "string",
        "effective_from": "date",
        "effective_to": "date",
        "is_current": "boolean",
        "version": "int",
        "created_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
    },
    required=(
        "stock_key",
        "symbol",
        "company_name",
        "effective_from",
        "effective_to",
        "is_current",
        "version",
    ),
    natural_key=("symbol", "version"),
    foreign_keys=LOOKUP_KEYS,
    max_lengths={
        "symbol": 10,
        "company_name": 200,
        "industry": 150,
        "market_cap_tier": 20,
        "country": 50,
        "currency": 10,
        "website": 255,
    },
)

FACTS = TableSchema(
    "fact_stock_prices",
    {
        "price_key": "bigint",
        "date_key": "int",
        "stock_key": "bigint",
        **dict.fromkeys(LOOKUP_KEYS, "bigint"),
        "open_price": PRICE_TYPE,
        "high_price": PRICE_TYPE,
        "low_price": PRICE_TYPE,
        "close_price": PRICE_TYPE,
        "adj_close_price": PRICE_TYPE,
        "volume": "bigint",
        "price_change": PRICE_TYPE,
        "daily_return_pct": PERCENT_TYPE,
        "high_low_spread": PRICE_TYPE,
        "created_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
    },
    required=("price_key", "date_key", "stock_key", *REQUIRED_MEASURES),
    natural_key=STOCK_DAY_KEYS,
    foreign_keys=("date_key", *STOCK_KEYS),
)

RUN_LOG = TableSchema(
    "etl_run_log",
    {
        "id": "bigint",
        "run_at": TIMESTAMP_TYPE,
        "rows_inserted": "bigint",
        "cleanup_ran": "boolean",
    },
    required=("id",),
)

# Price records quarantined by loads that predate this store. ``resolved_on`` is null while a record is unresolved.
QUARANTINE_ARCHIVE = TableSchema(
    "quarantined_prices",
    {
        "line_id": "bigint",
        "quarantined_at": TIMESTAMP_TYPE,
        **STAGED_PRICES.as_text().columns,
        "resolved_on": "date",
    },
)

# Price records rejected by the fact load, with their raw field values, a hash of the whole input batch and, if a retry
# has since loaded the record, its fact key.
QUARANTINE = TableSchema(
    "quarantined_bars",
    {
        **QUARANTINE_ARCHIVE.columns,
        "reason": "string",
        "delivery_id": "string",
        "price_key": "bigint",
    },
)

# Raw text of ingested CSV records whose fields don't match the schema.
MALFORMED_RECORDS = TableSchema(
    "malformed_records",
    {
        "source": "string",
        "record_id": "bigint",
        "file": "string",
        "cell_count": "int",
        "reason": "string",
        "raw_text": "string",
    },
)

# One row per line of each malformed price record, with the result of the latest repair run.
RECORD_REPAIRS = TableSchema(
    "record_repairs",
    {
        "record_id": "bigint",
        "file": "string",
        "line_number": "int",
        "line_text": "string",
        "repair": "string",
        "status": "string",
        "price_key": "bigint",
        "symbol": "string",
        "date_key": "int",
        **{measure: FACTS.columns[measure] for measure in MEASURES},
    },
)

# Symbols whose records the latest load skipped because they have no current version in the stock dimension.
UNKNOWN_SYMBOLS = TableSchema(
    "unknown_symbols",
    {
        "symbol": "string",
        "skipped_lines": "bigint",
        "first_date": "date",
        "last_date": "date",
        "has_versions": "boolean",
    },
)

LOOKUP_TABLES = (SECTORS, EXCHANGES, COUNTRIES, TIERS)
STAR_TABLES = (*LOOKUP_TABLES, STOCKS, FACTS)
INPUTS = (QUOTE_FEED, PROFILE_FEED, PRICE_LINES, COMPANY_LINES, INDUSTRY_CHANGES)
SCHEMAS_BY_NAME = {
    schema.name: schema
    for schema in (
        *INPUTS,
        DATES,
        *STAR_TABLES,
        RUN_LOG,
        QUARANTINE,
        QUARANTINE_ARCHIVE,
    )
}
