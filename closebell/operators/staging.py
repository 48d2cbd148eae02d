"""Transform vendor feeds into rows for the two staged files: price bars and company profiles."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions import cells, digits
from closebell.functions.tiers import cap_tier
from closebell.schemas import STAGED_COMPANIES
from closebell.sources.literals import create_literal_df

TARGET_ROW_COUNT = 100_000
MAX_DESCRIPTION_LENGTH = 300
DEFAULT_COUNTRY = "USA"
DEFAULT_CURRENCY = "USD"

QUOTE_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")

# Maps each staged company column to its source field in the profile response.
PROFILE_FIELDS = {
    "company_name": "longName",
    "exchange": "exchange",
    "currency": "currency",
    "country": "country",
    "sector": "sector",
    "industry": "industry",
    "market_cap": "marketCap",
    "ipo_date": "ipoExpectedDate",
    "website": "website",
    "employees": "fullTimeEmployees",
    "description": "longBusinessSummary",
}


def extract_quotes(feed_df: DataFrame) -> DataFrame:
    """Return one row per ticker and date from a feed with either a ``quotes`` array or one column per ticker."""
    has_quotes_array = dict(feed_df.dtypes).get("quotes", "").startswith("array")
    return explode_quotes(feed_df) if has_quotes_array else unpivot_quotes([feed_df])


def explode_quotes(feed_df: DataFrame) -> DataFrame:
    """Explode each download's ``quotes`` array into rows, keeping ``fetched_at`` and ``download_id``."""
    exploded_df = feed_df.selectExpr(
        "fetched_at", "download_id", "quote_date as date", "inline(quotes)"
    )
    return exploded_df.withColumnRenamed("ticker", "symbol")


def unpivot_quotes(
    download_dfs: Iterable[DataFrame], symbols: Iterable[str] | None = None
) -> DataFrame:
    """Unpivot wide downloads, which have one struct column per ticker, into one row per ticker and date.

    The symbol is the upper-cased column name, and the date comes from ``quote_date`` or ``Date``. Other non-struct
    columns pass through. Field names such as ``Adj Close`` are normalized, and missing fields become null. If
    ``symbols`` is given, only those tickers are returned; any that are missing from a download are skipped.
    """
    requested_symbols = None if symbols is None else set(symbols)
    ddl = ", ".join(
        ["symbol string", "date date", *(f"{name} double" for name in QUOTE_FIELDS)]
    )

    def unpivot_download(wide_df: DataFrame) -> DataFrame:
        struct_cols = [
            name for name, dtype in wide_df.dtypes if dtype.startswith("struct")
        ]
        ticker_cols = [
            f"`{name.replace('`', '``')}`"
            for name in struct_cols
            if requested_symbols is None or name.upper() in requested_symbols
        ]
        if not ticker_cols:
            return create_literal_df(wide_df.sparkSession, ddl)
        date_col = "quote_date" if "quote_date" in wide_df.columns else "Date"
        passthrough_cols = [
            name
            for name in wide_df.columns
            if name not in struct_cols and name.lower() != date_col.lower()
        ]
        quotes_df = wide_df.unpivot(
            [*passthrough_cols, date_col], ticker_cols, "symbol", "quote"
        )
        source_fields = {
            field.lower().replace(" ", "_"): field
            for field in quotes_df.schema["quote"].dataType.fieldNames()
        }
        quote_cols = [
            (
                F.col("quote")[source_fields[name]]
                if name in source_fields
                else F.lit(None)
            )
            .cast("double")
            .alias(name)
            for name in QUOTE_FIELDS
        ]
        return quotes_df.select(
            *passthrough_cols,
            F.upper("symbol").alias("symbol"),
            F.col(date_col).cast("date").alias("date"),
            *quote_cols,
        )

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(unpivot_download, download_dfs),
    )


def normalize_quotes(quotes_df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN close, and replace the remaining NaNs with nulls."""
    traded_df = quotes_df.filter("close is not null and not isnan(close)")
    return traded_df.withColumns(
        {name: F.expr(f"nanvl({name}, null)") for name in QUOTE_FIELDS}
    )


def derive_measures(bars_df: DataFrame) -> DataFrame:
    """Add ``price_change``, ``daily_return_pct`` and ``high_low_spread``, each rounded to four decimal places.

    Results are exact for the shortest decimal representation of each price, at any magnitude. Infinite prices
    yield null.
    """
    decimal_exprs = (
        f"{digits.as_decimal(name)} as _{name}"
        for name in ("open", "high", "low", "close")
    )
    return bars_df.selectExpr("*", *decimal_exprs).selectExpr(
        *bars_df.columns,
        f"{digits.difference('close', 'open', '_close', '_open')} as price_change",
        f"{digits.percent_change('open', 'close', '_open', '_close')} as daily_return_pct",
        f"{digits.difference('high', 'low', '_high', '_low')} as high_low_spread",
    )


def parse_profiles(feed_df: DataFrame) -> DataFrame:
    """Replace each response's JSON ``payload`` with the staged company columns and a ``failure`` column.

    ``failure`` is null if the payload is a well-formed JSON object. A type mismatch in one field does not affect
    the other fields.
    """

    def parse_payload(dtype: str) -> Column:
        fields = [
            f"{field} {dtype}"
            for name, field in PROFILE_FIELDS.items()
            if STAGED_COMPANIES.columns[name] == dtype
        ]
        options = {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "bad",
        }
        return F.from_json("payload", ", ".join([*fields, "bad string"]), options)

    def build_column_expr(name: str, field: str) -> str:
        if STAGED_COMPANIES.columns[name] == "double":
            return f"_numbers.{field}"
        value_expr = (
            f"left(_texts.{field}, {MAX_DESCRIPTION_LENGTH})"
            if name == "description"
            else f"_texts.{field}"
        )
        return f"coalesce({value_expr}, '{DEFAULT_CURRENCY if name == 'currency' else ''}')"

    # Any JSON value can be read as a string, so the string parse fails only on invalid syntax. However, it stops
    # after the first value. To detect trailing content, wrap the payload in an object and check that the parser
    # reaches a sentinel key after it. The sentinel is the payload's own hash, which the payload cannot contain.
    envelope_expr = """concat('{"reply":', payload, ',"', _seal, '":0}')"""
    failure_expr = rf"""
        case when coalesce(trim(payload), '') = '' then 'empty_reply'
             when payload rlike r'\A\s*\{{' and _texts.bad is null
                  and json_object_keys({envelope_expr}) = array('reply', _seal) then null
             else 'not_a_json_object' end"""
    parsed_df = feed_df.withColumns(
        {
            "_texts": parse_payload("string"),
            "_numbers": parse_payload("double"),
            "_seal": F.sha1("payload"),
        }
    )
    return parsed_df.selectExpr(
        *(name for name in feed_df.columns if name != "payload"),
        *(
            f"{build_column_expr(name, field)} as {name}"
            for name, field in PROFILE_FIELDS.items()
        ),
        f"{failure_expr} as failure",
    )


def clean_companies(raw_df: DataFrame, tier_stated_caps: bool = False) -> DataFrame:
    """Trim and cast company rows, fill in defaults, add ``market_cap_tier`` and drop rows without a symbol.

    A market cap or employee count that is zero, unparseable or overflows 64 bits becomes null, and a null market
    cap has an unknown tier. With ``tier_stated_caps``, the tier is instead derived from the raw market cap, even if
    it is fractional or overflows 64 bits.
    """
    # A value that underflows a double still counts as nonzero if its mantissa has a nonzero digit.
    stated_cap_expr = f"if(market_cap rlike '^[^eE]*[1-9]', coalesce(nullif({cells.parse_double('market_cap')}, 0), 1), null)"
    passthrough_cols = [
        name for name in raw_df.columns if name not in STAGED_COMPANIES.columns
    ]
    string_cols = (
        "symbol",
        "company_name",
        "exchange",
        "currency",
        "country",
        "sector",
        "industry",
        "website",
    )
    trimmed_df = cells.select_without_inlining(
        raw_df,
        *passthrough_cols,
        *(f"{cells.text(name)} as {name}" for name in (*string_cols, "description")),
        *(
            f"{cells.extract_numeric_string(name)} as {name}"
            for name in ("market_cap", "employees")
        ),
    )
    typed_df = cells.select_without_inlining(
        trimmed_df.filter("symbol is not null"),
        *passthrough_cols,
        *string_cols,
        f"left(description, {MAX_DESCRIPTION_LENGTH}) as description",
        *(
            f"{cells.parse_bigint(name)} as {name}"
            for name in ("market_cap", "employees")
        ),
        f"{stated_cap_expr if tier_stated_caps else 'null'} as stated_cap",
    )
    return typed_df.selectExpr(
        *passthrough_cols,
        "symbol",
        "coalesce(company_name, symbol) as company_name",
        "exchange",
        f"coalesce(currency, '{DEFAULT_CURRENCY}') as currency",
        f"coalesce(country, '{DEFAULT_COUNTRY}') as country",
        "sector",
        "industry",
        "nullif(market_cap, 0) as market_cap",
        f"{cap_tier('coalesce(nullif(market_cap, 0), stated_cap)')} as market_cap_tier",
        "website",
        "nullif(employees, 0) as employees",
        "description",
    )


def staging_summary(
    bars_df: DataFrame, target_rows: int = TARGET_ROW_COUNT
) -> DataFrame:
    """Summarize typed or raw staged bars in one row: row and symbol counts, date range and ``target_met``."""
    date_expr = (
        cells.parse_iso_date("date")
        if dict(bars_df.dtypes)["date"] == "string"
        else "date"
    )
    return bars_df.selectExpr(
        f"{cells.text('symbol')} as symbol", f"{date_expr} as date"
    ).selectExpr(
        "count(*) as row_count",
        "count(distinct symbol) as symbol_count",
        "min(date) as first_date",
        "max(date) as last_date",
        f"count(*) >= {int(target_rows)} as target_met",
    )


def count_by_sector(companies_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per sector within each group, most frequent first. Sectors are not normalized, so typos show up."""
    counts_df = (
        companies_df.fillna({"sector": ""})
        .groupBy(*group_cols, "sector")
        .agg(F.count("*").alias("companies"))
    )
    return counts_df.orderBy(*group_cols, F.desc("companies"), "sector")
