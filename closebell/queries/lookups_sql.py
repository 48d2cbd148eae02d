"""DuckDB SQL for the lookup queries, using their default parameter values."""

from closebell.queries.analytics_sql import (
    SECTOR_DAILY_SUMMARY,
    STOCK_MONTHLY_SUMMARY,
    TIER_QUARTERLY_SUMMARY,
)
from closebell.queries.shared_sql import FACTS_CTE, MEAN_RETURN

PRICE_HISTORY = f"""
with {FACTS_CTE}
select price_key, symbol, full_date, stock_key, open_price, high_price, low_price, close_price, adj_close_price, volume,
       price_change, daily_return_pct, high_low_spread
from facts where symbol = 'ZENTRAQ' and full_date between date '2024-01-01' and date '2026-03-25'
order by full_date, price_key
"""

SEGMENT_LOOKUPS = f"""
with {FACTS_CTE},
found as (
    select 'sector' as lookup, * from facts where sector_name = 'Lending & Cover'
    union all select 'tier', * from facts where market_cap_tier = 'Mid-cap'
    union all select 'country', * from facts where country_key in (from dim_country select country_key
                                                                   where country_code = 'JPN')
    union all select 'sector_period', * from facts where sector_name = 'Technology' and year = 2025 and quarter = 1)
select lookup, year, month, count(*) as row_count, count(distinct stock_key) as stock_count,
       sum(volume)::decimal(28,0) as total_volume, {MEAN_RETURN} as avg_daily_return_pct
from found where year is not null group by all
"""

DATE_VOLUME_LOOKUPS = f"""
with {FACTS_CTE},
found as (
    select 'day' as lookup, * from facts where full_date = date '2025-03-14'
    union all select 'month', * from facts where year = 2025 and month = 3
    union all select 'heavy_volume', * from facts where volume > 500000000 and full_date is not null)
select lookup, price_key, full_date, stock_key, symbol, close_price, volume, daily_return_pct from found
"""

SUMMARY_LOOKUPS = f"""
with daily as ({SECTOR_DAILY_SUMMARY}),
monthly as (select *, make_date(year, month, 1) as first_day from ({STOCK_MONTHLY_SUMMARY})),
quarterly as (select *, make_date(year, [1, 4, 7, 10][quarter], 1) as first_day from ({TIER_QUARTERLY_SUMMARY}))
select 'daily_period' as lookup, full_date as period_start, sector_name as member, avg_daily_return_pct
from daily where year = 2025 and month = 3
union all select 'daily_sector', full_date, sector_name, avg_daily_return_pct
from daily where sector_name = 'Technology'
union all select 'monthly_period', first_day, symbol, avg_daily_return_pct from monthly where first_day = '2025-03-01'
union all select 'monthly_symbol', first_day, symbol, avg_daily_return_pct from monthly where symbol = 'ZENTRAQ'
union all select 'monthly_sector', first_day, symbol, avg_daily_return_pct from monthly where sector_name = 'Technology'
union all select 'quarterly_period', first_day, market_cap_tier, avg_daily_return_pct
from quarterly where first_day = '2025-01-01'
union all select 'quarterly_tier', first_day, market_cap_tier, avg_daily_return_pct
from quarterly where market_cap_tier = 'Mega-cap'
"""
