"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

Each reference query is a plain single-node SQL equivalent of the Spark query of the same name, and the tests compare
their results. To remain an independent check, the reference queries share no code with the Spark implementation: they
join an actual calendar table, apply changes sequentially and round using 128-bit integer arithmetic.
"""

from decimal import Decimal

_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]+"

CALENDAR_CTE = """calendar as (
    select strftime(d, '%Y%m%d')::int as date_key, d::date as full_date, year(d)::int as year, month(d)::int as month,
           monthname(d) as month_name, quarter(d)::int as quarter, 'Q' || quarter(d) as fiscal_quarter,
           dayname(d) as day_name, isodow(d) > 5 as is_weekend
    from generate_series(date '2018-01-01', date '2030-12-31', interval 1 day) days(d))"""

# All facts left-joined to the calendar and dimensions. Attributes are null where the fact's foreign key has no match.
FACTS_CTE = f"""{CALENDAR_CTE},
facts as (
    select f.*, calendar.* exclude (date_key), symbol, company_name, is_current, sector_name, exchange_code,
           exchange_name, e.country, country_name, region, market_type, tier_name as market_cap_tier, min_market_cap,
           max_market_cap, s.sector_key as stock_sector_key, s.cap_tier_key as stock_tier_key
    from fact_stock_prices f
    left join calendar on calendar.date_key = f.date_key
    left join dim_stock s on s.stock_key = f.stock_key
    left join dim_sector on dim_sector.sector_key = f.sector_key
    left join dim_exchange e on e.exchange_key = f.exchange_key
    left join dim_country c on c.country_key = f.country_key
    left join dim_market_cap_tier t on t.cap_tier_key = f.cap_tier_key)"""

# Facts deduplicated to one row per symbol and date, keeping the lowest price_key.
BARS_CTE = f"""{FACTS_CTE},
bars as (
    from facts where symbol is not null and full_date is not null
    qualify row_number() over (partition by symbol, full_date order by price_key) = 1)"""

CURRENT_ROWS_CTE = """current_rows as (
    from dim_stock where is_current qualify row_number() over (partition by symbol order by stock_key desc) = 1)"""


def to_scaled_int(value: str) -> str:
    """Return SQL that converts a value with up to four decimal places to an integer scaled by 10,000."""
    return f"(({value})::decimal(30,4) * 10000)::hugeint"


def ratio(numerator: str, denominator: str, scale: int, precision: int = 18) -> str:
    """Return SQL that divides two integers, rounding half away from zero. A zero denominator yields null."""
    dividend = f"({numerator})::hugeint"
    divisor = f"nullif(({denominator})::hugeint, 0)"
    scaled_quotient = f"sign({dividend}) * sign({divisor}) * ((2 * {10**scale} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"(({scaled_quotient})::decimal(30,0) * {Decimal(10) ** -scale:f})::decimal({precision},{scale})"


def round_to_decimal(value: str, scale: int = 2) -> str:
    return f"round({value}, {scale})::decimal(18,{scale})"


def mean(
    value: str, scale: int, divisor: int = 1, over: str = "", precision: int = 18
) -> str:
    return ratio(
        f"sum({to_scaled_int(value)}) {over}",
        f"count({value}) {over} * {10000 * divisor}",
        scale,
        precision,
    )


def total_volume(divisor: int, scale: int = 2) -> str:
    return ratio("sum(volume)", str(divisor), scale, 28)


def change(first: str, last: str, precision: int = 18) -> str:
    return ratio(
        f"({to_scaled_int(last)} - {to_scaled_int(first)}) * 100",
        to_scaled_int(first),
        2,
        precision,
    )


def trim_whitespace(column: str) -> str:
    return f"regexp_replace({column}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def text(column: str) -> str:
    return f"nullif({trim_whitespace(column)}, '')"


def extract_number(column: str) -> str:
    return rf"nullif(regexp_extract({trim_whitespace(column)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '')"


def truncate_to_bigint(number: str) -> str:
    return f"try_cast(trunc(try_cast({number} as decimal(38,15))) as bigint)"


def day(column: str) -> str:
    return rf"try_cast(regexp_extract({trim_whitespace(column)}, '^\d\d\d\d-\d\d-\d\d$') as date)"


def tier(market_cap: str) -> str:
    return f"""case when coalesce({market_cap}, 0) = 0 then 'Unknown' when {market_cap} >= 200e9 then 'Mega-cap'
        when {market_cap} >= 10e9 then 'Large-cap' when {market_cap} >= 2e9 then 'Mid-cap' when {market_cap} >= 300e6 then 'Small-cap'
        else 'Micro-cap' end"""


MEAN_RETURN = mean("daily_return_pct", 4)
MEAN_CLOSE = mean("close_price", 2)
MEAN_SPREAD = mean("high_low_spread", 2)
# Cast to decimal first to remove floating-point error, so that exact ties round correctly.
VOLATILITY = round_to_decimal("stddev_samp(daily_return_pct)::decimal(28,11)", 4)
SHARPE = round_to_decimal(
    "(avg(daily_return_pct) / nullif(stddev_samp(daily_return_pct), 0))::decimal(28,11)",
    4,
)
RISING = "count(*) filter (daily_return_pct > 0)"
NEGATIVE_RETURN_COUNT = "count(*) filter (daily_return_pct < 0)"
FIRST_CLOSE = "first(close_price order by date_key, price_key)"
LAST_CLOSE = "last(close_price order by date_key, price_key)"
