"""DuckDB SQL for the analytical reports and summaries."""

from closebell.queries.shared_sql import (
    FACTS_CTE,
    NEGATIVE_RETURN_COUNT,
    FIRST_CLOSE,
    LAST_CLOSE,
    MEAN_CLOSE,
    MEAN_RETURN,
    MEAN_SPREAD,
    RISING,
    SHARPE,
    VOLATILITY,
    change,
    mean,
    ratio,
    round_to_decimal,
    total_volume,
)

TOP_TOTAL_RETURN = f"""
with {FACTS_CTE},
used as (
    select facts.* replace (t.tier_name as market_cap_tier)
    from facts join dim_market_cap_tier t on t.cap_tier_key = stock_tier_key
    where is_current and full_date is not null and sector_name is not null and close_price is not null),
ends as (select symbol, {FIRST_CLOSE} as first_close, {LAST_CLOSE} as last_close from used group by symbol)
select distinct symbol, company_name, sector_name, market_cap_tier, {round_to_decimal("first_close")} as start_price,
       {round_to_decimal("last_close")} as end_price, {change("first_close", "last_close")} as total_return_pct
from used join ends using (symbol)
order by total_return_pct desc nulls first, symbol, company_name, sector_name, market_cap_tier
limit 10
"""

SECTOR_PERFORMANCE = f"""
with {FACTS_CTE}
select sector_name, count(distinct symbol) as num_stocks, count(*) as total_trading_days,
       {MEAN_RETURN} as avg_daily_return_pct, {VOLATILITY} as volatility_stddev, {MEAN_SPREAD} as avg_daily_spread,
       {round_to_decimal("max(daily_return_pct)")} as best_single_day_pct,
       {round_to_decimal("min(daily_return_pct)")} as worst_single_day_pct,
       {mean("volume", 0, precision=19)}::bigint as avg_daily_volume
from facts where is_current and sector_name is not null
group by all order by avg_daily_return_pct desc nulls first, sector_name
"""

MONTHLY_SECTOR_VOLUME = f"""
with {FACTS_CTE}
select year, month, month_name, sector_name, {total_volume(10**6)} as total_volume_millions,
       {mean("volume", 0, precision=19)}::bigint as avg_daily_volume, count(distinct symbol) as active_stocks
from facts where is_current and year >= 2023 and not is_weekend and sector_name is not null
group by all order by year, month, total_volume_millions desc nulls first, sector_name
"""

MOST_VOLATILE_STOCKS = f"""
with {FACTS_CTE}
select symbol, company_name, sector_name, market_cap_tier, {MEAN_SPREAD} as avg_daily_spread,
       {round_to_decimal("avg(high_low_spread / nullif(close_price, 0) * 100)::decimal(28,10)")} as avg_spread_pct_of_price,
       {VOLATILITY} as return_volatility, {round_to_decimal("max(high_price)")} as all_time_high,
       {round_to_decimal("min(low_price)")} as all_time_low
from facts where is_current and sector_name is not null and market_cap_tier is not null
group by all order by avg_spread_pct_of_price desc nulls first, symbol, company_name, sector_name, market_cap_tier
limit 15
"""

SECTOR_YEAR_OVER_YEAR = f"""
with {FACTS_CTE},
years as (
    select sector_name, year, {MEAN_CLOSE} as avg_price, {MEAN_RETURN} as avg_return_pct,
           {total_volume(10**6, 0)} as total_vol_millions
    from facts where is_current and year between 2022 and 2026 and sector_name is not null group by all)
select years.*, {change("earlier.avg_price", "years.avg_price")} as yoy_price_change_pct
from years left join years earlier on earlier.sector_name = years.sector_name and earlier.year = years.year - 1
order by years.sector_name, years.year
"""

TOP_VOLUME_DAYS = f"""
with {FACTS_CTE}
select full_date, day_name, fiscal_quarter, symbol, company_name, sector_name, volume,
       {round_to_decimal("close_price")} as close_price, {round_to_decimal("daily_return_pct")} as daily_return_pct,
       {round_to_decimal("high_low_spread")} as price_swing
from facts where is_current and full_date is not null and sector_name is not null and volume is not null
order by volume desc, full_date, symbol, price_key
limit 10
"""

TIER_RISK_RETURN = f"""
with {FACTS_CTE}
select market_cap_tier, {ratio("min_market_cap", "1000000000", 9, 19)} as min_cap_billion,
       count(distinct symbol) as num_stocks, count(*) as trading_day_records, {MEAN_RETURN} as avg_daily_return_pct,
       {VOLATILITY} as risk_stddev, {SHARPE} as sharpe_ratio_proxy, {mean("volume", 2, 10**6)} as avg_volume_millions,
       {MEAN_SPREAD} as avg_price_spread
from facts where is_current and market_cap_tier != 'Unknown'
group by all order by min_cap_billion desc nulls first, market_cap_tier
"""

QUARTERLY_PERFORMANCE = f"""
with {FACTS_CTE}
select year, fiscal_quarter, count(distinct symbol) as active_stocks, count(*) as trading_records,
       {MEAN_CLOSE} as avg_close_price, {MEAN_RETURN} as avg_daily_return, {total_volume(10**9)} as total_vol_billions,
       {MEAN_SPREAD} as avg_daily_spread, {RISING} as positive_days, {NEGATIVE_RETURN_COUNT} as negative_days,
       {ratio(f"100 * {RISING}", "count(*)", 1)} as pct_positive_days
from facts where is_current and year >= 2024
group by all order by year, fiscal_quarter
"""

MOVING_AVERAGES = f"""
with {FACTS_CTE}
select price_key, full_date, symbol, {round_to_decimal("close_price")} as daily_close,
       {mean("close_price", 2, over="over (series rows 29 preceding)")} as ma_30_day,
       {mean("close_price", 2, over="over (series rows 89 preceding)")} as ma_90_day,
       {ratio("volume", "1000000", 2)} as volume_millions
from facts where is_current and year >= 2024 and sector_name = 'Technology'
window series as (partition by symbol order by full_date, price_key)
"""

COUNTRY_EXCHANGE_PROFILE = f"""
with {FACTS_CTE}
select country_name, region, market_type, exchange_code, count(distinct symbol) as num_stocks,
       {MEAN_CLOSE} as avg_close_price, {MEAN_RETURN} as avg_daily_return,
       {mean("volume", 2, 10**6)} as avg_volume_millions, {VOLATILITY} as return_volatility, count(*) as total_records
from facts where is_current and country_name is not null and exchange_code is not null
group by all
order by num_stocks desc, avg_daily_return desc nulls first, country_name, region nulls first, market_type nulls first,
         exchange_code
"""

SECTOR_YEAR_ROLLUP = f"""
with {FACTS_CTE}
select coalesce(sector_name, '★ ALL SECTORS') as sector, coalesce(facts.year::varchar, '★ ALL YEARS') as year,
       count(*) as trading_records, {MEAN_CLOSE} as avg_close_price, {MEAN_RETURN} as avg_daily_return_pct,
       {total_volume(10**9)} as total_vol_billions, {VOLATILITY} as return_volatility
from facts where is_current and facts.year between 2022 and 2026 and sector_name is not null
group by rollup (sector_name, facts.year) order by sector_name, facts.year
"""

SECTOR_YEAR_REGION_CUBE = f"""
with {FACTS_CTE}
select coalesce(sector_name, '★ ALL SECTORS') as sector, coalesce(facts.year::varchar, '★ ALL YEARS') as year,
       if(grouping(facts.region) = 1, '★ ALL REGIONS', facts.region) as region, count(*) as records,
       count(distinct symbol) as num_stocks, {MEAN_RETURN} as avg_daily_return_pct, {VOLATILITY} as volatility,
       {total_volume(10**9)} as total_vol_billions
from facts
where is_current and facts.year between 2023 and 2026 and sector_name is not null and country_name is not null
group by cube (sector_name, facts.year, facts.region)
order by sector_name, facts.year, grouping(facts.region), facts.region
"""

SECTOR_DAILY_SUMMARY = f"""
with {FACTS_CTE}
select full_date, year, month, month_name, quarter, fiscal_quarter, day_name, is_weekend, sector_name,
       count(distinct symbol) as num_stocks, {mean("open_price", 2)} as avg_open, {MEAN_CLOSE} as avg_close,
       {mean("high_price", 2)} as avg_high, {mean("low_price", 2)} as avg_low,
       {total_volume(10**6)} as total_volume_millions, {MEAN_RETURN} as avg_daily_return_pct,
       {VOLATILITY} as return_volatility, {MEAN_SPREAD} as avg_spread, {RISING} as positive_stocks,
       {NEGATIVE_RETURN_COUNT} as negative_stocks, {round_to_decimal("max(daily_return_pct)")} as best_return_pct,
       {round_to_decimal("min(daily_return_pct)")} as worst_return_pct
from facts where is_current and not is_weekend and sector_name is not null
group by all
"""

_STOCK_MONTH_FACTS = f"""{FACTS_CTE},
used as (
    select *, first_value(open_price ignore nulls) over whole_month as first_open,
              last_value(close_price ignore nulls) over whole_month as last_close
    from facts
    where is_current and not is_weekend and sector_name is not null and market_cap_tier is not null
      and country_name is not null and exchange_code is not null
    window whole_month as (partition by symbol, year, month order by full_date, price_key
                           rows between unbounded preceding and unbounded following))"""
_STOCK_MONTH = """year, month, month_name, fiscal_quarter, symbol, company_name, sector_name, market_cap_tier,
    country_name, exchange_code"""
_STOCK_MONTH_MEASURES = f"""count(*) as trading_days, {round_to_decimal("min(first_open)")} as month_open,
    {round_to_decimal("max(high_price)")} as month_high, {round_to_decimal("min(low_price)")} as month_low,
    {round_to_decimal("min(last_close)")} as month_close, {total_volume(10**6)} as total_volume_millions,
    {mean("volume", 2, 10**6)} as avg_daily_volume_millions, {MEAN_RETURN} as avg_daily_return_pct,
    {round_to_decimal("sum(daily_return_pct)", 4)} as total_monthly_return_pct, {VOLATILITY} as monthly_volatility,
    {MEAN_SPREAD} as avg_daily_spread, {RISING} as positive_days, {NEGATIVE_RETURN_COUNT} as negative_days"""

STOCK_MONTHLY_SUMMARY = f"""
with {_STOCK_MONTH_FACTS}
select {_STOCK_MONTH}, {_STOCK_MONTH_MEASURES} from used group by all
"""

STOCK_MONTH_DRILLDOWN = f"""
with {_STOCK_MONTH_FACTS}
select full_date, {_STOCK_MONTH}, {_STOCK_MONTH_MEASURES}
from used group by full_date, open_price, close_price, {_STOCK_MONTH}
"""

TIER_QUARTERLY_SUMMARY = f"""
with {FACTS_CTE}
select year, quarter, fiscal_quarter, market_cap_tier, min_market_cap, max_market_cap,
       count(distinct symbol) as num_stocks, count(*) as total_records, {MEAN_RETURN} as avg_daily_return_pct,
       {round_to_decimal("sum(daily_return_pct)")} as cumulative_return_pct, {VOLATILITY} as return_volatility,
       {SHARPE} as sharpe_ratio_proxy, {mean("volume", 2, 10**6)} as avg_daily_vol_millions,
       {total_volume(10**9)} as total_vol_billions, {MEAN_CLOSE} as avg_close_price, {MEAN_SPREAD} as avg_daily_spread,
       {RISING} as winning_days, {NEGATIVE_RETURN_COUNT} as losing_days, {ratio(f"100 * {RISING}", "count(*)", 1)} as win_rate_pct
from facts where is_current and not is_weekend and market_cap_tier != 'Unknown'
group by all
"""
