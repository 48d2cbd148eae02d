"""DuckDB SQL for the maintenance reports and the table state after maintenance."""

from closebell.queries.analytics_sql import (
    SECTOR_DAILY_SUMMARY,
    STOCK_MONTHLY_SUMMARY,
    TIER_QUARTERLY_SUMMARY,
)
from closebell.queries.quality_sql import DUPLICATE_GROUPS
from closebell.queries.shared_sql import FACTS_CTE

RUN_LOG_SUMMARY = """
select count(*) as total_runs, count(*) filter (cleanup_ran) as cleanup_runs,
       coalesce(replace(strftime(max(run_at), '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'Never') as last_run,
       ((4 - count(*) % 4) % 4)::int as runs_until_cleanup
from etl_run_log
"""

FACT_COVERAGE = f"""
with {FACTS_CTE}
select count(full_date) as dated_rows, min(full_date) as oldest_date, max(full_date) as newest_date,
       count(distinct full_date) as distinct_days
from facts
"""

RETENTION_PREVIEW = f"""
with {FACTS_CTE}
select date '2021-05-05' as cutoff_date, count(*) as rows_to_delete from facts where full_date <= date '2021-05-05'
"""

REFRESH_SUMMARIES = f"""
select 'mv_sector_performance_daily' as summary_name, true as populated, count(*) as row_count
from ({SECTOR_DAILY_SUMMARY})
union all select 'mv_stock_monthly_summary', true, count(*) from ({STOCK_MONTHLY_SUMMARY})
union all select 'mv_market_cap_tier_quarterly', true, count(*) from ({TIER_QUARTERLY_SUMMARY})
"""

MAINTENANCE_DRY_RUN = f"""
select * exclude (distinct_days), (select count(*) from ({DUPLICATE_GROUPS})) as duplicate_groups,
       (select rows_to_delete from ({RETENTION_PREVIEW})) as rows_to_delete,
       (select count(*) from fact_stock_prices) as rows_after
from ({FACT_COVERAGE})
"""

MAINTENANCE_CLEAN = f"""
with {FACTS_CTE}
select price_key, date_key, stock_key, sector_key, open_price, close_price, volume, daily_return_pct
from facts where full_date is null or full_date > date '2021-05-05'
qualify row_number() over (partition by stock_key, date_key order by price_key) = 1
"""

APPLY_RETENTION = f"""
with {FACTS_CTE},
marked as (select *, coalesce(full_date <= date '2023-05-05', false) as expired from facts)
select year, count(*) as rows_before, count(*) filter (expired) as rows_deleted,
       count(*) filter (not expired) as remaining_rows, min(full_date) filter (not expired) as oldest_date,
       max(full_date) filter (not expired) as newest_date
from marked group by year
"""

CLUSTER_FACTS = """
select date_key // 10000 as year, count(*) as row_count, count(distinct stock_key) as stock_count,
       min(date_key) as first_date_key, max(date_key) as last_date_key, sum(volume)::decimal(28,0) as total_volume,
       sum(close_price)::decimal(28,4) as total_close
from fact_stock_prices group by 1
"""

REMOVE_DUPLICATES = f"""
with {FACTS_CTE},
ranked as (select *, price_key = min(price_key) over (partition by stock_key, date_key) as stays from facts)
select year, count(*) as rows_before, count(*) filter (not stays) as rows_deleted,
       count(*) filter (stays) as remaining_rows, min(full_date) as oldest_date, max(full_date) as newest_date
from ranked group by all
"""
