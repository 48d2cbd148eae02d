"""DuckDB SQL for the contents of the published documents and exported tables."""

from closebell.queries.dashboard_sql import (
    PRICE_TREND,
    SECTOR_RETURN,
    SECTOR_VOLATILITY,
    TOP_STOCKS_BY_RETURN,
    TOP_STOCKS_BY_VOLUME,
)
from closebell.queries.shared_sql import (
    CALENDAR_CTE,
    FIRST_CLOSE,
    LAST_CLOSE,
    MEAN_RETURN,
    SHARPE,
    change,
)


def _chart_sql(
    name: str, source_sql: str, label_col: str, value_col: str, ranked: bool = True
) -> str:
    order_by = (
        f"order by {value_col} desc nulls first, {label_col}"
        if ranked
        else f"order by {label_col}"
    )
    return f"""select '{name}' as chart, coalesce(list({label_col} {order_by}), []) as labels,
        coalesce(list({value_col}::varchar::double {order_by}), []) as data from ({source_sql})"""


PUBLISH_DASHBOARD_CHARTS = f"""
{_chart_sql("price-trend", f"from ({PRICE_TREND}) where avg_close is not null", "month", "avg_close", ranked=False)}
union all {_chart_sql("sector-return", SECTOR_RETURN, "sector_name", "avg_return")}
union all {_chart_sql("sector-volatility", SECTOR_VOLATILITY, "sector_name", "volatility")}
union all {_chart_sql("volume", TOP_STOCKS_BY_VOLUME, "symbol", "total_vol_billions")}
union all {_chart_sql("top-stocks", TOP_STOCKS_BY_RETURN, "symbol", "total_return")}
union all select 'sector-list', coalesce(list(sector_name order by sector_name), []), [] from dim_sector
"""

EXECUTIVE_INSIGHTS = f"""
with {CALENDAR_CTE},
used as (
    select f.*, symbol, company_name, sector_name as sector, tier_name, year
    from fact_stock_prices f
    join dim_stock s on s.stock_key = f.stock_key and is_current
    join dim_sector on dim_sector.sector_key = s.sector_key
    left join dim_market_cap_tier t on t.cap_tier_key = s.cap_tier_key
    left join calendar on calendar.date_key = f.date_key),
period as (from used where year between 2022 and 2024)
(select 'top_stocks' as section, symbol as label, company_name, sector, null::int as year,
        {change(FIRST_CLOSE, LAST_CLOSE)}::decimal(18,4) as value
 from used where close_price is not null group by stock_key, symbol, company_name, sector
 order by value desc nulls first, symbol, stock_key limit 3)
union all select 'sector_perf', null, null, sector, null, {MEAN_RETURN} from period group by sector
union all select 'year_trend', null, null, sector, year, {MEAN_RETURN} from period group by sector, year
union all (select 'tier_perf', tier_name, null, null, null, {SHARPE} as value
           from period where tier_name is not null group by tier_name
           order by value desc nulls first, tier_name limit 3)
"""

EXPORT_TO_DATABASE = f"""
with {CALENDAR_CTE}
select 'dim_date' as table_name, count(*) as row_count from calendar
union all select 'dim_sector', count(*) from dim_sector
union all select 'dim_exchange', count(*) from dim_exchange
union all select 'dim_country', count(*) from dim_country
union all select 'dim_market_cap_tier', count(*) from dim_market_cap_tier
union all select 'dim_stock', count(*) from dim_stock
union all select 'fact_stock_prices', count(*) from fact_stock_prices
"""

_LOOKUP_KEYS = {
    "dim_sector": "sector_key",
    "dim_exchange": "exchange_key",
    "dim_country": "country_key",
    "dim_market_cap_tier": "cap_tier_key",
}
_KEY_COLUMNS = [
    ("dim_date", "date_key"),
    *_LOOKUP_KEYS.items(),
    *(("dim_stock", key) for key in ("stock_key", *_LOOKUP_KEYS.values())),
    *(
        ("fact_stock_prices", key)
        for key in ("price_key", "date_key", "stock_key", *_LOOKUP_KEYS.values())
    ),
]
_RETENTION_FILTER = "where date_key not in (select date_key from dim_date where full_date <= date '2021-05-05')"

# The planner's distinct counts are only estimates, so the exact counts here use a different column name.
KEY_STATISTICS = f"with {CALENDAR_CTE}, dim_date as (from calendar)" + " union all ".join(
    f"""
select '{stage}' as stage, '{table}' as table_name, '{key}' as column_name, count(*) as row_count,
       count(*) as planner_rows, count(*) - count({key}) as null_count, min({key})::bigint as min_key,
       max({key})::bigint as max_key, count(distinct {key}) as distinct_count
from {table} {_RETENTION_FILTER if (stage, table) == ("cleaned", "fact_stock_prices") else ""}"""
    for stage in ("published", "cleaned")
    for table, key in _KEY_COLUMNS
)

PUBLISH_SQL_TABLES = f"select * exclude (distinct_count) from ({KEY_STATISTICS})"
