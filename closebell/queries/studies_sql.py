"""DuckDB reference queries for the market studies and for the model fits that have a unique solution."""

from closebell.queries.shared_sql import (
    BARS_CTE,
    CURRENT_ROWS_CTE,
    FACTS_CTE,
    MEAN_RETURN,
    VOLATILITY,
    change,
    mean,
    ratio,
    to_scaled_int,
)

_POINT_IN_TIME_CONDITION = (
    "v.symbol = b.symbol and b.full_date between v.effective_from and v.effective_to"
)
_LATEST_VERSION_FILTER = "row_number() over (partition by price_key order by v.effective_from desc, v.stock_key desc) = 1"

POINT_IN_TIME_BARS = f"""
with {FACTS_CTE}
select price_key, b.symbol, full_date, close_price, v.stock_key as valid_stock_key, v.version::int as version,
       v.company_name, v.industry, v.market_cap_tier
from facts b left join dim_stock v on {_POINT_IN_TIME_CONDITION}
where b.symbol is not null and full_date is not null
qualify {_LATEST_VERSION_FILTER}
"""

SECTOR_PERFORMANCE_AS_WAS = f"""
with {BARS_CTE}, {CURRENT_ROWS_CTE},
placed as (
    select b.symbol, year, daily_return_pct, v.sector_key
    from bars b join dim_stock v on {_POINT_IN_TIME_CONDITION} qualify {_LATEST_VERSION_FILTER}),
today as (select symbol, sector_name as sector_today from current_rows join dim_sector using (sector_key))
select sector_name, year, count(*) as bar_count, count(distinct symbol) as num_stocks,
       count(*) filter (sector_today is distinct from sector_name) as reclassified_bars,
       {MEAN_RETURN} as avg_daily_return_pct, {VOLATILITY} as volatility
from placed join dim_sector using (sector_key) left join today using (symbol)
group by all
"""

TIER_TRANSITION_RETURNS = f"""
with {BARS_CTE}, {CURRENT_ROWS_CTE},
returns as (
    select symbol, {change("arg_min(close_price, full_date)", "arg_max(close_price, full_date)")} as return_pct
    from bars where close_price > 0 group by symbol),
origins as (from dim_stock qualify row_number() over (partition by symbol order by version, stock_key) = 1)
select coalesce(origins.market_cap_tier, 'Unknown') as from_tier,
       coalesce(current_rows.market_cap_tier, 'Unknown') as to_tier, count(*) as num_stocks,
       {mean("return_pct", 2)} as avg_return_pct, max(return_pct) as best_return_pct
from returns join origins using (symbol) join current_rows using (symbol)
group by all
"""

SECTOR_VOLUME_MOMENTUM = f"""
with {BARS_CTE},
months as (
    select sector_name, date_trunc('month', full_date) as start, sum(volume) as shares
    from bars where volume >= 0 and sector_name is not null group by all)
select m.sector_name, strftime(m.start, '%Y-%m') as month, m.shares::decimal(28,0) as total_volume,
       {ratio("100 * m.shares", "sum(m.shares) over (partition by m.start)", 2)} as share_pct,
       {ratio("100 * (m.shares - earlier.shares)", "earlier.shares", 2, 28)} as mom_change_pct
from months m
left join months earlier on earlier.sector_name = m.sector_name and earlier.start + interval 1 month = m.start
"""

VOLUME_CONCENTRATION = f"""
with {BARS_CTE},
totals as (select symbol, sum(volume) as shares from bars where volume > 0 group by symbol)
select symbol, shares::decimal(28,0) as total_volume, row_number() over ranked as volume_rank,
       {ratio("100 * shares", "sum(shares) over ()", 6, 9)} as share_pct,
       {ratio("100 * sum(shares) over ranked", "sum(shares) over ()", 6, 9)} as cumulative_share_pct,
       {ratio("shares", "lead(shares) over ranked", 2, 28)} as times_next
from totals window ranked as (order by shares desc, symbol)
"""

QUARTER_SEASONALITY = f"""
with {BARS_CTE},
used as (
    select *, volume / avg(volume) over (partition by symbol, year) as relative
    from bars where volume > 0 and sector_name is not null)
select sector_name, quarter, count(*) as bar_count, avg(relative) as volume_index,
       stddev_samp(daily_return_pct) as return_volatility
from used group by all
"""

DRAWDOWN_RECOVERY = f"""
with {BARS_CTE},
series as (
    select symbol, full_date, adj_close_price as price,
           max(adj_close_price) over (partition by symbol order by full_date) as peak
    from bars where adj_close_price > 0),
troughs as (
    from series where price < peak
    qualify row_number() over (
        partition by symbol order by {to_scaled_int("price")} * {10**25} // {to_scaled_int("peak")}, full_date) = 1),
dated as (
    select symbol,
           (select min(s.full_date) from series s where s.symbol = t.symbol and s.price = t.peak) as peak_date,
           full_date as trough_date, {ratio(f"100 * {to_scaled_int('peak - price')}", to_scaled_int("peak"), 2)} as max_drawdown_pct,
           (select min(s.full_date) from series s
            where s.symbol = t.symbol and s.full_date > t.full_date and s.price > t.peak) as recovery_date
    from troughs t)
select *, coalesce(recovery_date <= trough_date + interval 18 month, false) as recovered_in_18_months from dated
"""

VOLUME_SPIKE_MARKET_MOVES = f"""
with {BARS_CTE},
market as (
    select full_date as market_date, {MEAN_RETURN} as move
    from bars where not is_weekend and daily_return_pct is not null group by all)
select symbol, full_date, volume, daily_return_pct,
       (select arg_max(move, market_date) from market where market_date < full_date) as previous_market_return_pct,
       (select move from market where market_date = full_date) as market_return_pct,
       (select arg_min(move, market_date) from market where market_date > full_date) as next_market_return_pct
from bars where not is_weekend and volume > 500000000
"""

ADJUSTED_TOTAL_RETURN = f"""
with {BARS_CTE},
returns as (
    select symbol, min(full_date) as first_date, max(full_date) as last_date,
           {change("arg_min(close_price, full_date)", "arg_max(close_price, full_date)")} as price_return_pct,
           {change("arg_min(adj_close_price, full_date)", "arg_max(adj_close_price, full_date)")} as adjusted_return_pct
    from bars where close_price > 0 and adj_close_price > 0 group by symbol)
select *, (adjusted_return_pct - price_return_pct)::decimal(18,2) as difference_pct from returns
"""

LIKELY_SPLITS = f"""
with {BARS_CTE}
select symbol, lag(full_date) over series as previous_date, full_date, lag(close_price) over series as previous_close,
       close_price, lag(close_price / adj_close_price) over series / (close_price / adj_close_price) as split_ratio
from bars where close_price > 0 and adj_close_price > 0
window series as (partition by symbol order by full_date)
qualify round(greatest(split_ratio, 1 / split_ratio), 13) >= 1.2
"""

MARKET_SENSITIVITY = f"""
with {BARS_CTE},
paired as (
    select symbol, daily_return_pct::double as own,
           round(avg(daily_return_pct) over (partition by full_date), 12) as market
    from bars where daily_return_pct is not null)
select symbol, count(*) as bar_count,
       if(count(distinct market) > 1, regr_intercept(own, market), null) as alpha,
       if(count(distinct market) > 1, regr_slope(own, market), null) as beta,
       if(count(distinct market) > 1 and count(distinct own) > 1, corr(own, market) ** 2, null) as r_squared
from paired group by symbol having count(*) >= 30
"""

SECTOR_HOLDING_RETURNS = f"""
with {BARS_CTE},
ends as (
    select symbol, date_trunc('month', full_date)::date as month_start, adj_close_price::double as close, sector_name
    from bars where adj_close_price > 0 qualify full_date = max(full_date) over (partition by symbol, year, month)),
growths as (
    select b.sector_name, a.month_start, a.close / b.close as growth
    from ends a join ends b on a.symbol = b.symbol and a.month_start = b.month_start + interval 1 month),
sectors as (
    select sector_name, month_start, count(*) as num_stocks, avg(growth) as monthly_growth from growths group by all),
market as (select month_start, avg(growth) as monthly_growth from growths group by all)
select *,
       (select if(count(*) = 36, product(monthly_growth), null) from sectors p
        where p.sector_name = s.sector_name and datediff('month', p.month_start, s.month_start) between 0 and 35
       ) as growth_3y,
       (select if(count(*) = 36, product(monthly_growth), null) from market p
        where datediff('month', p.month_start, s.month_start) between 0 and 35) as market_growth_3y
from sectors s where sector_name is not null
"""
