"""DuckDB SQL for the dashboard datasets."""

from closebell.queries.shared_sql import (
    FACTS_CTE,
    FIRST_CLOSE,
    LAST_CLOSE,
    MEAN_CLOSE,
    MEAN_RETURN,
    VOLATILITY,
    change,
    total_volume,
)

TOP_STOCKS_BY_RETURN = f"""
select stock_key, symbol, {change(FIRST_CLOSE, LAST_CLOSE)} as total_return
from fact_stock_prices join dim_stock using (stock_key) where is_current and close_price is not null
group by all order by total_return desc nulls first, symbol, stock_key
limit 10
"""

DASHBOARD_KPIS = f"""
with {FACTS_CTE},
best as (from ({TOP_STOCKS_BY_RETURN}) order by total_return desc nulls first, symbol limit 1)
select (select count(*) from fact_stock_prices) as total_rows,
       (select count(distinct symbol) from dim_stock where is_current) as total_symbols,
       coalesce(min(year), 2021) as date_start_year, 2026 as date_end_year, {MEAN_RETURN} as avg_daily_return,
       {MEAN_CLOSE} as avg_close_price, coalesce((select symbol from best), 'N/A') as best_symbol,
       (select if(count(*) = 0, 0, max(total_return)) from best) as best_return,
       2026 - coalesce(min(year), 2021) as year_span
from facts where full_date is not null
"""

PRICE_TREND = f"""
with {FACTS_CTE}
select strftime(full_date, '%Y-%m') as month, {MEAN_CLOSE} as avg_close
from facts where full_date >= date '2023-05-06' group by 1 order by 1
"""

PRICE_TREND_FILTERED = f"""
with {FACTS_CTE}
select strftime(full_date, '%Y-%m') as month, {MEAN_CLOSE} as avg_close
from facts where year between 2022 and 2024 and sector_name = 'Technology' group by 1 order by 1
"""

TOP_STOCKS_BY_VOLUME = f"""
select symbol, {total_volume(10**9)} as total_vol_billions
from fact_stock_prices join dim_stock using (stock_key) where is_current and volume is not null
group by all order by total_vol_billions desc, symbol
limit 10
"""

SECTOR_RISK_RETURN = f"""
select sector_name, {MEAN_RETURN} as avg_return, {VOLATILITY} as volatility
from fact_stock_prices join dim_sector using (sector_key)
group by all order by volatility desc nulls first, sector_name
"""

SECTOR_RETURN = f"""
select sector_name, avg_return from ({SECTOR_RISK_RETURN})
where avg_return is not null order by avg_return desc, sector_name
"""

SECTOR_VOLATILITY = f"""
select sector_name, volatility from ({SECTOR_RISK_RETURN})
where avg_return is not null order by volatility desc nulls first, sector_name
"""

_BREAKDOWN_MEASURES = f"""count(*) as total_rows, count(distinct stock_key) as stock_count, {MEAN_RETURN} as avg_return,
    {VOLATILITY} as volatility, {total_volume(10**9)} as total_vol_b"""

EXCHANGE_BREAKDOWN = f"""
select exchange_code, exchange_name, country, {_BREAKDOWN_MEASURES}
from fact_stock_prices join dim_exchange using (exchange_key)
group by all order by avg_return desc nulls first, exchange_code
"""

CAP_TIER_BREAKDOWN = f"""
select tier_name, {_BREAKDOWN_MEASURES}
from fact_stock_prices join dim_market_cap_tier using (cap_tier_key)
group by all order by avg_return desc nulls first, tier_name
"""
