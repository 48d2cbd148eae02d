"""DuckDB SQL for price staging, the fact loads, and the final state of the price streams."""

from closebell.queries.companies_sql import (
    PROFILE_RESPONSES_CTE,
    payload_number_sql,
    payload_text_sql,
)
from closebell.queries.shared_sql import (
    CALENDAR_CTE,
    CURRENT_ROWS_CTE,
    NEGATIVE_RETURN_COUNT,
    MEAN_CLOSE,
    MEAN_RETURN,
    RISING,
    day,
    extract_number,
    ratio,
    text,
    tier,
    total_volume,
    truncate_to_bigint,
)

_MEASURE_COLUMN_MAP = {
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
_MEASURES = ", ".join(_MEASURE_COLUMN_MAP.values())
_KEYS = "stock_key, exchange_key, sector_key, country_key, cap_tier_key"


def _scaled_integer_sql(price_field: str) -> str:
    """Return SQL that converts a double's shortest decimal representation to an integer in units of 1e-20."""
    return f"replace(try_cast(quote.{price_field}::varchar as decimal(32,20))::varchar, '.', '')::hugeint"


def _derived_measure_sql(numerator: str, denominator: str) -> str:
    return f"{ratio(numerator, denominator, 4, 28)}::varchar::double"


STAGE_PRICES = f"""
select quote.ticker as symbol, quote_date as date,
       {", ".join(f"nullif(quote.{name}, 'nan') as {name}" for name in list(_MEASURE_COLUMN_MAP)[:6])},
       {_derived_measure_sql(f"{_scaled_integer_sql('close')} - {_scaled_integer_sql('open')}", str(10**20))} as price_change,
       {_derived_measure_sql(f"100 * ({_scaled_integer_sql('close')} - {_scaled_integer_sql('open')})", _scaled_integer_sql("open"))} as daily_return_pct,
       {_derived_measure_sql(f"{_scaled_integer_sql('high')} - {_scaled_integer_sql('low')}", str(10**20))} as high_low_spread
from (select quote_date, unnest(quotes) as quote from quote_feed) where not isnan(quote.close)
"""

UNPIVOT_QUOTES = f"""
select download_id, upper(ticker) as symbol, quote_date as date,
       {", ".join(f"nullif(quote.{name}, 'nan') as {name}" for name in list(_MEASURE_COLUMN_MAP)[:6])}
from (unpivot wide_quote_feed on columns(* exclude (download_id, quote_date, fetched_at)) into name ticker value quote)
where not isnan(quote.close)
"""


def _validate_lines_sql(source: str) -> str:
    """Return CTEs that cast and validate the raw string rows in ``source``.

    ``checked`` holds every row with its dimension keys and a ``reason`` if rejected; ``accepted`` holds the valid rows.
    """

    def cast_measure_sql(column: str) -> str:
        number_sql = extract_number(f"r.{column}")
        if column == "volume":
            return truncate_to_bigint(number_sql)
        limit = 10_000 if column == "daily_return_pct" else 100_000_000
        rounded_sql = f"round(try_cast({number_sql} as decimal(38,20)), 4)"
        return f"if(abs({rounded_sql}) < {limit}, {rounded_sql}, null)::decimal({len(str(limit)) + 3},4)"

    overflow_predicate = " or ".join(
        f"({extract_number(f'r.{column}')} is not null and {cast_measure_sql(column)} is null)"
        for column in _MEASURE_COLUMN_MAP
    )
    return f"""{CALENDAR_CTE},
typed as (
    select line_id, r.symbol as raw_symbol, r.date as raw_date, {text("r.symbol")} as symbol, calendar.*,
           {", ".join(f"{cast_measure_sql(column)} as {measure}" for column, measure in _MEASURE_COLUMN_MAP.items())}, {overflow_predicate} as overflows
    from {source} r left join calendar on full_date = {day("r.date")}),
checked as (
    select typed.*, current_rows.* exclude (symbol),
           case when date_key is null then 'unknown_date'
                when current_rows.symbol is null then 'unknown_symbol'
                when open_price + high_price + low_price + close_price is null or volume is null then 'missing_measure'
                when overflows then 'overflow' end as reason
    from typed left join current_rows on current_rows.symbol = typed.symbol),
accepted as (from checked where reason is null)"""


_VALIDATED_LINES_CTE = f"{CURRENT_ROWS_CTE}, {_validate_lines_sql('raw_stock_prices')}"
# An infinite quote must count as an overflow. The string "inf" would not, so replace it with an out-of-range number.
_STAGED_LINES = f"""(
    select row_number() over () as line_id, symbol, date::varchar as date,
           {", ".join(f"replace({column}::varchar, 'inf', '1e30') as {column}" for column in _MEASURE_COLUMN_MAP)}
    from ({STAGE_PRICES}))"""
_RETENTION_PREDICATE = (
    "((select count(*) + 1 from etl_run_log) % 4 != 0 or full_date > date '2021-05-05')"
)

STAGING_SUMMARY = f"""
select count(*) as row_count, count(distinct {text("symbol")}) as symbol_count, min({day("date")}) as first_date,
       max({day("date")}) as last_date, count(*) >= 100000 as target_met
from raw_stock_prices
"""

REJECTED_BARS = f"""
with {_VALIDATED_LINES_CTE}
select line_id, raw_symbol as symbol, raw_date as date, reason from checked where reason is not null
"""

_UNRESOLVED_LINES_CTE = f"{CURRENT_ROWS_CTE}, {_validate_lines_sql('(from quarantined_prices where resolved_on is null)')}"

QUARANTINE_BACKLOG = f"""
with {_UNRESOLVED_LINES_CTE}
select coalesce(reason, 'loadable') as status, count(*) as open_lines, count(distinct checked.symbol) as symbols,
       min(quarantined_at)::date as oldest, max(quarantined_at)::date as newest
from checked join quarantined_prices using (line_id) group by all
"""

RETRY_QUARANTINE = f"""
with {_UNRESOLVED_LINES_CTE}
select line_id, if(resolved_on is null, coalesce(checked.reason, 'loaded'), 'resolved_earlier') as status,
       if(status = 'loaded', date '2026-05-05', q.resolved_on) as resolved_on,
       a.date_key, a.stock_key, a.sector_key, a.close_price, a.volume, a.daily_return_pct
from quarantined_prices q left join checked using (line_id) left join accepted a using (line_id)
"""

WRITE_OFF_QUARANTINE = f"""
with {_UNRESOLVED_LINES_CTE},
hopeless as (
    select line_id,
           case when date_key is null then 'unknown_date'
                when typed.symbol is null then 'unknown_symbol'
                when open_price + high_price + low_price + close_price is null or typed.volume is null
                    then 'missing_measure'
                when overflows then 'overflow' end as reason
    from typed join quarantined_prices using (line_id)
    where date '2026-05-05' - quarantined_at::date > 90)
select line_id, if(reason is not null, 'written_off', if(q.resolved_on is null, 'open', 'resolved_earlier')) as status,
       reason, if(reason is null, q.resolved_on, date '2026-05-05') as resolved_on
from quarantined_prices q left join hopeless using (line_id)
"""

UNKNOWN_SYMBOL_REPORT = f"""
with {_VALIDATED_LINES_CTE}
select symbol, count(*) as skipped_lines, min(full_date) as first_date, max(full_date) as last_date,
       symbol in (select symbol from dim_stock) as has_versions
from checked where reason = 'unknown_symbol' and symbol is not null group by symbol
"""

ONBOARD_NEW_SYMBOLS = f"""
with {_VALIDATED_LINES_CTE},
waiting as (
    select symbol, full_date, volume,
           open_price + high_price + low_price + close_price is not null and volume is not null
           and not overflows as fits
    from checked where reason = 'unknown_symbol'),
companies as (
    select {text("m.symbol")} as symbol, {text("m.company_name")} as name, {text("m.sector")} as sector_name
    from company_metadata m
    qualify row_number() over (partition by {text("m.symbol")} order by snapshot_date desc, row_id) = 1)
select symbol, coalesce(name, symbol) as company_name, sector_name, count(*) filter (fits) as fact_rows,
       min(full_date) filter (fits) as first_date, max(full_date) filter (fits) as last_date,
       (sum(volume) filter (fits))::decimal(28,0) as total_volume, count(*) filter (not fits) as rejected_lines
from waiting join companies using (symbol) group by all
"""

STREAM_INGEST_BARS = f"""
with {_VALIDATED_LINES_CTE}
select line_id, date_key, {_KEYS}, {_MEASURES} from accepted
"""

LOAD_FACTS = f"""
with {_VALIDATED_LINES_CTE}
select line_id, line_id as price_key, date_key, {_KEYS}, {_MEASURES} from accepted where {_RETENTION_PREDICATE}
"""

LOAD_FACTS_ALL_OR_NOTHING = f"""
with {_VALIDATED_LINES_CTE},
counts as (
    select count(*) as rows_read, count(*) filter (reason like 'unknown%') as rows_skipped,
           count(*) filter (reason not like 'unknown%') as rows_violating,
           count(distinct {text("raw_date")}) filter (reason = 'unknown_date') as unknown_dates,
           count(distinct symbol) filter (reason = 'unknown_symbol') as unknown_symbols
    from checked)
select if(rows_violating > 0, 'failed', 'loaded') as status, *,
       if(rows_violating > 0, 0, rows_read - rows_skipped) as rows_inserted,
       if(rows_violating > 0, (select count(*) from fact_stock_prices), rows_inserted) as rows_stored,
       if(rows_violating > 0, (select count(*) from fact_stock_prices), rows_inserted) >= 100000 as target_met
from counts
"""

UPSERT_BARS = f"""
with {_VALIDATED_LINES_CTE},
winners as (
    select stock_key, date_key, sector_key, struct_pack({_MEASURES}) as measures
    from accepted qualify row_number() over (partition by stock_key, date_key order by line_id desc) = 1),
stored as (select *, struct_pack({_MEASURES}) as measures from fact_stock_prices),
merged as (
    select price_key, date_key, stock_key, if(price_key is null, w.sector_key, f.sector_key) as sector_key,
           coalesce(w.measures, f.measures) as m,
           case when price_key is null then 'inserted' when w.measures is null then 'kept'
                when w.measures is distinct from f.measures then 'updated' else 'unchanged' end as action
    from stored f full join winners w using (stock_key, date_key))
select price_key as old_price_key, date_key, stock_key, sector_key, m.close_price, m.adj_close_price, m.volume,
       m.daily_return_pct, action
from merged
"""

REFRESH_CHANGED_MONTHS = f"""
with {_VALIDATED_LINES_CTE},
all_bars as (
    select stock_key, year, month, full_date, false as is_new, price_key as sequence, {_MEASURES}
    from fact_stock_prices join calendar using (date_key)
    union all select stock_key, year, month, full_date, true, line_id, {_MEASURES} from accepted)
select stock_key, year, month, count(*) as trading_days, count(*) filter (is_new) as new_bars,
       any_value(open_price order by full_date, is_new, sequence) as month_open, max(high_price) as month_high,
       min(low_price) as month_low,
       any_value(close_price order by full_date desc, is_new desc, sequence desc) as month_close,
       sum(volume)::decimal(28,0) as total_volume
from all_bars group by all having new_bars > 0
"""

REKEY_FACTS = f"""
with {CURRENT_ROWS_CTE}
select price_key, date_key, f.stock_key as old_stock_key, c.stock_key, c.exchange_key, c.sector_key, c.country_key,
       c.cap_tier_key
from fact_stock_prices f join dim_stock s using (stock_key) join current_rows c on c.symbol = s.symbol
where (f.stock_key, f.exchange_key, f.sector_key, f.country_key, f.cap_tier_key)
      is distinct from (c.stock_key, c.exchange_key, c.sector_key, c.country_key, c.cap_tier_key)
"""

REBUILD_WAREHOUSE = f"""
with {PROFILE_RESPONSES_CTE},
current_rows as (
    select {text("p.symbol")} as symbol, coalesce({text(payload_text_sql("longName"))}, {text("p.symbol")}) as company_name,
           {text(payload_text_sql("sector"))} as sector_name,
           coalesce({text(payload_text_sql("exchange"))}, 'OTHER') as exchange_code,
           {tier(payload_number_sql("marketCap"))} as market_cap_tier
    from replies p where {text("p.symbol")} is not null
    qualify row_number() over (partition by {text("p.symbol")} order by fetch_id) = 1),
{_validate_lines_sql(_STAGED_LINES)}
select c.*, count(line_id) as fact_rows, min(full_date) as first_date, max(full_date) as last_date,
       {MEAN_RETURN} as avg_daily_return_pct
from current_rows c left join accepted using (symbol) group by all
"""

DAILY_REFRESH = f"""
with {CURRENT_ROWS_CTE}, {_validate_lines_sql(_STAGED_LINES)}
select full_date, sector_name, count(distinct symbol) as num_stocks, {MEAN_CLOSE} as avg_close,
       {total_volume(10**6)} as total_volume_millions, {MEAN_RETURN} as avg_daily_return_pct
from accepted join dim_sector using (sector_key) where not is_weekend and {_RETENTION_PREDICATE} group by all
"""

STREAM_LATEST_BARS = f"""
with {_VALIDATED_LINES_CTE}
select symbol, full_date as bar_date, line_id, close_price, volume,
       count(*) over (partition by symbol, full_date) as times_seen
from typed where symbol is not null and full_date is not null and close_price is not null
qualify line_id = max(line_id) over (partition by symbol, full_date)
"""

STREAM_SECTOR_DAILY = f"""
with {_VALIDATED_LINES_CTE},
latest as (from accepted qualify line_id = max(line_id) over (partition by symbol, full_date))
select full_date, sector_name, count(*) as num_stocks, sum(volume)::decimal(28,0) as total_volume,
       {MEAN_RETURN} as avg_daily_return_pct, {RISING} as positive_stocks, {NEGATIVE_RETURN_COUNT} as negative_stocks
from latest join dim_sector using (sector_key) where not is_weekend group by all
"""

STREAM_QUALITY_COUNTERS = f"""
with {CALENDAR_CTE},
lines as (
    select landed_at::date as landing_date, full_date,
           {", ".join(f"{extract_number(f'r.{column}')}::double as {measure}" for column, measure in _MEASURE_COLUMN_MAP.items())}
    from raw_stock_prices r left join calendar on full_date = {day("r.date")})
select landing_date, count(*) as total_rows, count(*) filter (least(open_price, close_price) <= 0) as bad_prices,
       count(*) filter (high_price < low_price) as bad_hl,
       count(*) filter (open_price is null or close_price is null) as "nulls",
       count(*) filter (daily_return_pct is null) as null_returns, count(*) filter (full_date is null) as bad_dates,
       count(*) filter (full_date < landing_date) as late_rows
from lines group by landing_date
"""

STREAM_VOLUME_ALERTS = f"""
with {_VALIDATED_LINES_CTE}
select symbol, full_date as bar_date, line_id, volume, company_name
from checked where volume > 500000000 and full_date is not null and stock_key is not null
qualify line_id = min(line_id) over (partition by symbol, full_date)
"""
