"""DuckDB reference queries for the data quality checks and audits."""

from closebell.queries.shared_sql import (
    CALENDAR_CTE,
    CURRENT_ROWS_CTE,
    FACTS_CTE,
    ratio,
    to_scaled_int,
)

# Check names are omitted because they are display labels, not computed results.
VERIFY_WAREHOUSE = f"""
with {FACTS_CTE},
observations(check_no, observed) as (
    select 1, count(*) from calendar
    union all select 2, count(*) from dim_sector
    union all select 3, count(*) from dim_exchange
    union all select 4, count(*) from dim_country
    union all select unnest([5, 31]), count(*) from dim_market_cap_tier
    union all select 6, count(*) from dim_stock
    union all select unnest([7, 8]), count(*) from facts
    union all select 9, count(*) from facts where full_date is null
    union all select 10, count(*) from facts where symbol is null
    union all select 11, count(sector_key) from facts where sector_name is null
    union all select 12, count(country_key) from facts where country_name is null
    union all select 13, count(*) from (select 1 from facts group by stock_key, date_key having count(*) > 1)
    union all select 14, count(*) from facts where open_price is null
    union all select 15, count(*) from facts where high_price is null
    union all select 16, count(*) from facts where low_price is null
    union all select 17, count(*) from facts where close_price is null
    union all select 18, count(*) from facts where volume is null
    union all select 19, count(*) from facts where high_price < low_price
    union all select 20, count(*) from facts where close_price <= 0
    union all select 21, count(*) from facts where volume < 0
    union all select 22, count(*) from facts where least(open_price, high_price, low_price) <= 0
    union all select unnest([23, 24]), max(full_date) - min(full_date) from facts
    union all select 25, count(*) from dim_stock where is_current
    union all select 26, count(*) from dim_stock where is_current and effective_to = date '9999-12-31'
    union all select 27, count(*) from dim_stock where not is_current and effective_to = date '9999-12-31'
    union all select 28, count(distinct symbol) from facts
    union all select 29, count(*) from dim_stock where sector_key is null
    union all select 30, count(*) from dim_stock where exchange_key is null)
select check_no, observed, coalesce(
    case when check_no = 1 then observed >= 4748
         when check_no <= 7 or check_no in (24, 28) then observed > 0
         when check_no = 8 then observed >= 100000
         when check_no = 23 then observed >= 1095
         when check_no = 25 then observed = (select count(distinct symbol) from dim_stock)
         when check_no = 26 then observed = (select count(*) from dim_stock where is_current)
         when check_no = 31 then observed >= 6
         else observed = 0 end, false) as passed
from observations order by check_no
"""

VERIFICATION_SUMMARY = f"""
select count(*) filter (checks.passed) as passed, count(*) filter (not checks.passed) as failed, count(*) as total
from ({VERIFY_WAREHOUSE}) checks
"""

VERIFY_WAREHOUSE_STRICT = f"""
with {FACTS_CTE},
observations(check_name, observed) as (
    select 'recent_data', date '2026-05-05' - max(full_date) from facts
    union all select 'one_current_row', count(*)
        from (select 1 from dim_stock group by symbol having count(*) filter (is_current) != 1)
    union all select 'no_overlap', count(*)
        from dim_stock a join dim_stock b on a.symbol = b.symbol and a.stock_key < b.stock_key
        where greatest(a.effective_from, b.effective_from) <= least(a.effective_to, b.effective_to)
    union all select 'facts_have_current_stock', count(distinct symbol)
        from facts where symbol not in (select symbol from dim_stock where is_current)
    union all select 'exchange_orphans', count(exchange_key) from facts where exchange_code is null
    union all select 'tier_orphans', count(cap_tier_key) from facts where market_cap_tier is null)
select *, coalesce(if(check_name = 'recent_data', observed <= 30, observed = 0), false) as passed from observations
"""

QUALITY_SUMMARY = """
select count(*) as total_rows, sum(if(least(open_price, close_price) <= 0, 1, 0))::bigint as bad_prices,
       sum(if(high_price < low_price, 1, 0))::bigint as bad_hl,
       sum(if(open_price + close_price is null, 1, 0))::bigint as "nulls",
       sum(if(daily_return_pct is null, 1, 0))::bigint as null_returns
from fact_stock_prices
"""

_CONSTRAINT_RULES = [
    *(
        ("fact_stock_prices", "price_key", column, "not_null", f"{column} is null")
        for column in ("open_price", "high_price", "low_price", "close_price", "volume")
    ),
    *(
        (
            table,
            key,
            column,
            "foreign_key",
            f"{column} is not null and {column} not in (select {column} from {parent})",
        )
        for table, key, foreign_keys in (
            (
                "fact_stock_prices",
                "price_key",
                {"date_key": "calendar", "stock_key": "dim_stock"},
            ),
            ("dim_stock", "stock_key", {}),
        )
        for column, parent in {
            **foreign_keys,
            "sector_key": "dim_sector",
            "exchange_key": "dim_exchange",
            "country_key": "dim_country",
            "cap_tier_key": "dim_market_cap_tier",
        }.items()
    ),
    *(
        ("dim_stock", "stock_key", column, "length", f"length({column}) > {max_length}")
        for column, max_length in dict(
            symbol=10,
            company_name=200,
            industry=150,
            market_cap_tier=20,
            country=50,
            currency=10,
            website=255,
        ).items()
    ),
]

CONSTRAINT_VIOLATIONS = f"with {FACTS_CTE}\n" + "\nunion all ".join(
    f"select '{table}' as table_name, {key} as row_key, '{column}' as column_name, '{rule}' as rule"
    f" from {table} where {violation_condition}"
    for table, key, column, rule, violation_condition in _CONSTRAINT_RULES
)

KEY_VIOLATIONS = "\nunion all ".join(
    f"select '{table}' as table_name, '{rule}' as rule, min({key}) as first_row_key, count(*) as row_count"
    f" from {table} group by {columns} having count(*) > 1"
    for table, key, natural_key in (
        ("dim_sector", "sector_key", "sector_name"),
        ("dim_exchange", "exchange_key", "exchange_code"),
        ("dim_country", "country_key", "country_code"),
        ("dim_market_cap_tier", "cap_tier_key", "tier_name"),
        ("dim_stock", "stock_key", "symbol, version"),
        ("fact_stock_prices", "price_key", "stock_key, date_key"),
    )
    for rule, columns in (("primary_key", key), ("natural_key", natural_key))
)

DUPLICATE_GROUPS = """
select stock_key, date_key, count(*) as cnt from fact_stock_prices
group by all having cnt > 1 order by cnt desc, stock_key, date_key
"""

CONFLICTING_BARS = """
select stock_key, date_key, count(*) as fact_count,
       count(distinct (open_price, high_price, low_price, close_price, adj_close_price, volume, price_change,
                       daily_return_pct, high_low_spread)) as variant_count,
       first(close_price order by price_key) as first_close, last(close_price order by price_key) as last_close
from fact_stock_prices group by all having variant_count > 1
"""

DERIVED_MEASURE_MISMATCHES = f"""
select price_key, column_name, stored::decimal(20,4) as stored, expected::decimal(20,4) as expected
from (
    select price_key, 'price_change', price_change, close_price - open_price, 0.0001 from fact_stock_prices
    union all select price_key, 'high_low_spread', high_low_spread, high_price - low_price, 0.0001
    from fact_stock_prices
    union all select price_key, 'daily_return_pct', daily_return_pct,
        {ratio(f"100 * {to_scaled_int('close_price - open_price')}", to_scaled_int("open_price"), 4, 20)},
        0.0001 + 0.01 * (abs(open_price) + abs(close_price)) / open_price / open_price
    from fact_stock_prices
) compared(price_key, column_name, stored, expected, slack)
where abs(stored - expected) > slack or (stored is null) != (expected is null)
"""

SYMBOL_COVERAGE = f"""
with {FACTS_CTE},
present as (select distinct symbol, full_date from facts where symbol is not null and not is_weekend),
numbered as (select *, dense_rank() over (order by full_date) as market_day from present),
gaps as (select *, lead(market_day) over (partition by symbol order by full_date) - market_day - 1 as gap from numbered)
select symbol, has_current, count(full_date) as days_present, min(full_date) as first_date, max(full_date) as last_date,
       coalesce(max(market_day) - min(market_day) + 1 - count(full_date), 0) as days_missing,
       coalesce(max(gap), 0) as longest_gap,
       coalesce((select max(full_date) from present) - max(full_date) > 30, true) as is_stale
from (select symbol, bool_or(is_current) as has_current from dim_stock group by symbol) left join gaps using (symbol)
group by symbol, has_current
"""

VERSION_HISTORY_AUDIT = """
with ordered as (
    select *, (select max(e.effective_to) from dim_stock e
               where e.symbol = s.symbol and (e.effective_from, e.stock_key) < (s.effective_from, s.stock_key)) as reach
    from dim_stock s)
select symbol, count(*) as version_rows, count(*) filter (is_current) as current_rows,
       count(*) filter (effective_from <= reach) as overlap_count,
       count(*) filter (effective_from - reach >= 2) as gap_count,
       count(*) filter (is_current != (effective_to = date '9999-12-31')) as flag_conflicts,
       count(*) filter (effective_to < effective_from) as reversed_rows
from ordered group by symbol
having current_rows != 1 or overlap_count + gap_count + flag_conflicts + reversed_rows > 0
"""

STOCK_VERSION_HISTORY = f"""
with {CURRENT_ROWS_CTE}
select stock_key, symbol, (row_number() over (partition by symbol order by version, stock_key))::int as position,
       industry, version::int as version, is_current, effective_from, effective_to,
       stock_key in (select stock_key from current_rows) as used_for_loads
from dim_stock
"""

CURRENT_STOCK_VERSIONS = f"""
with {CURRENT_ROWS_CTE}
select symbol, stock_key, exchange_key, sector_key, country_key, cap_tier_key from current_rows
"""

CALENDAR_COVERAGE = f"""
with {CALENDAR_CTE},
days as (
    select calendar.*, count(price_key) as fact_rows, count(distinct stock_key) as stock_count
    from calendar left join fact_stock_prices using (date_key) group by all)
select date_key, full_date, day(full_date)::int as day, month, month_name, quarter, year,
       dayofweek(full_date)::int as day_of_week, day_name, is_weekend, not is_weekend as is_trading_day,
       false as is_holiday, fiscal_quarter, week(full_date)::int as week_of_year, fact_rows, stock_count,
       not is_weekend and fact_rows = 0
           and exists (from days other where other.fact_rows > 0 and other.full_date < days.full_date)
           and exists (from days other where other.fact_rows > 0 and other.full_date > days.full_date) as is_gap
from days
"""
