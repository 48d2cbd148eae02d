"""DuckDB SQL for company staging and the dimension loads.

Newly assigned surrogate keys may be any unused values, so the queries omit them.
"""

from closebell.queries.shared_sql import (
    CURRENT_ROWS_CTE,
    extract_number,
    text,
    tier,
    trim_whitespace,
    truncate_to_bigint,
)

PROFILE_RESPONSES_CTE = """replies as (
    select fetch_id, symbol, payload from profile_feed
    where case when json_valid(payload) then json_type(payload) = 'OBJECT' end)"""


def payload_text_sql(field: str, default: str = "") -> str:
    return f"coalesce(payload ->> '{field}', '{default}')"


def payload_number_sql(field: str) -> str:
    is_number = f"json_type(payload, '$.{field}') in ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, payload ->> '{field}', null)::double"


STAGE_COMPANIES = f"""
with {PROFILE_RESPONSES_CTE}
select symbol, {payload_text_sql("longName")} as company_name, {payload_text_sql("exchange")} as exchange,
       {payload_text_sql("currency", "USD")} as currency, {payload_text_sql("country")} as country,
       {payload_text_sql("sector")} as sector, {payload_text_sql("industry")} as industry,
       {payload_number_sql("marketCap")} as market_cap, {payload_text_sql("ipoExpectedDate")} as ipo_date,
       {payload_text_sql("website")} as website, {payload_number_sql("fullTimeEmployees")} as employees,
       left({payload_text_sql("longBusinessSummary")}, 300) as description
from replies
"""

_COMPANY_LINES_CTE = f"""lines as (
    select row_id, snapshot_date, {text("m.symbol")} as symbol,
           coalesce({text("m.company_name")}, {text("m.symbol")}) as company_name, {text("m.exchange")} as exchange,
           {text("m.currency")} as currency, {text("m.country")} as country, {text("m.sector")} as sector_name,
           {text("m.industry")} as industry, nullif({truncate_to_bigint(extract_number("m.market_cap"))}, 0) as market_cap,
           {tier(f"{extract_number('m.market_cap')}::double")} as market_cap_tier, {text("m.website")} as website,
           nullif({truncate_to_bigint(extract_number("m.employees"))}, 0) as employees, left({text("m.description")}, 300) as description
    from company_metadata m)"""

_KNOWN_COUNTRIES_CTE = """known(name, code) as (values
    ('United States', 'USA'), ('US', 'USA'), ('United Kingdom', 'GBR'), ('UK', 'GBR'), ('China', 'CHN'),
    ('Japan', 'JPN'), ('Germany', 'DEU'), ('France', 'FRA'), ('Canada', 'CAN'), ('Australia', 'AUS'),
    ('India', 'IND'))"""

CLEAN_COMPANIES = f"""
with {_COMPANY_LINES_CTE}
select row_id, symbol, company_name, exchange, coalesce(currency, 'USD') as currency,
       coalesce(country, 'USA') as country, sector_name as sector, industry, market_cap,
       {tier("market_cap")} as market_cap_tier, website, employees, description
from lines where symbol is not null
"""

SECTOR_COMPANY_COUNTS = """
select snapshot_date, coalesce(sector, '') as sector, count(*) as companies
from company_metadata group by 1, 2 order by 1, 3 desc, 2
"""

RESOLVE_COMPANY_KEYS = f"""
with {_COMPANY_LINES_CTE}, {_KNOWN_COUNTRIES_CTE}
select row_id, symbol, (select max(sector_key) from dim_sector s where s.sector_name = l.sector_name) as sector_key,
       coalesce((select exchange_key from dim_exchange where exchange_code = l.exchange),
                (select exchange_key from dim_exchange where exchange_code = 'OTHER')) as exchange_key,
       coalesce((select country_key from dim_country where country_code = coalesce(code, left(l.country, 10), 'USA')),
                (select country_key from dim_country where country_code = 'OTHER')) as country_key,
       coalesce((select cap_tier_key from dim_market_cap_tier where tier_name = l.market_cap_tier),
                (select cap_tier_key from dim_market_cap_tier where tier_name = 'Unknown')) as cap_tier_key
from lines l left join known on name = l.country where symbol is not null
"""

DETECT_COMPANY_CHANGES = f"""
with {_COMPANY_LINES_CTE}, {CURRENT_ROWS_CTE},
flagged as (
    select snapshot_date, symbol, stock_key,
           if(stock_key is null, null, l.company_name is distinct from c.company_name) as name_changed,
           if(stock_key is null, null, l.sector_name is distinct from s.sector_name) as sector_changed,
           if(stock_key is null, null, l.industry is distinct from c.industry) as industry_changed,
           if(stock_key is null, null, l.market_cap_tier is distinct from c.market_cap_tier) as tier_changed
    from lines l left join current_rows c using (symbol) left join dim_sector s using (sector_key)
    where symbol is not null qualify row_number() over (partition by snapshot_date, symbol order by row_id) = 1)
select snapshot_date, symbol, stock_key,
       case when stock_key is null then 'new'
            when name_changed or sector_changed or industry_changed or tier_changed then 'changed'
            else 'unchanged' end as status,
       name_changed, sector_changed, industry_changed, tier_changed
from flagged
"""

SEED_DIMENSIONS = """
with stored as (
    select 'dim_exchange' as dimension, exchange_key as old_key, exchange_code as code, exchange_name as name,
           null::bigint as min_market_cap, null::bigint as max_market_cap
    from dim_exchange
    union all select 'dim_country', country_key, country_code, country_name, null, null from dim_country
    union all select 'dim_market_cap_tier', cap_tier_key, tier_name, tier_name, min_market_cap, max_market_cap
    from dim_market_cap_tier),
seeds(dimension, code, name, low, high) as (
    select 'dim_exchange', *, null, null from (values
        ('NASDAQ', 'NASDAQ Stock Market'), ('NYSE', 'New York Stock Exchange'), ('NYQ', 'NYSE (Yahoo format)'),
        ('NMS', 'NASDAQ Market Select'), ('NGM', 'NASDAQ Global Market'), ('LSE', 'London Stock Exchange'),
        ('OTHER', 'Other / Unknown Exchange'))
    union all select 'dim_country', *, null, null from (values
        ('USA', 'United States'), ('GBR', 'United Kingdom'), ('CHN', 'China'), ('JPN', 'Japan'), ('DEU', 'Germany'),
        ('FRA', 'France'), ('CAN', 'Canada'), ('AUS', 'Australia'), ('IND', 'India'), ('OTHER', 'Other / Unknown'))
    union all select 'dim_market_cap_tier', tier, * from (values
        ('Mega-cap', 200e9, null), ('Large-cap', 10e9, 200e9), ('Mid-cap', 2e9, 10e9), ('Small-cap', 300e6, 2e9),
        ('Micro-cap', 0, 300e6), ('Unknown', null, null)) tiers(tier))
from stored
union all
select dimension, null, code, name, low::bigint, high::bigint from seeds anti join stored using (dimension, code)
"""

LOAD_SECTORS = f"""
with {_COMPANY_LINES_CTE}
select sector_name, industry_group, false as is_new from dim_sector
union all
select sector_name, first(industry order by row_id), true
from lines anti join dim_sector using (sector_name) where sector_name is not null group by sector_name
"""

LOAD_EXCHANGES = f"""
with {_COMPANY_LINES_CTE}
select exchange_code, exchange_name, country, timezone, currency, trading_hours, false as is_new from dim_exchange
union all
select distinct exchange, exchange || ' Exchange', 'USA', 'America/New_York', 'USD', '09:30-16:00 ET', true
from lines anti join dim_exchange on exchange_code = exchange where exchange is not null
"""

LOAD_COUNTRIES = f"""
with {_COMPANY_LINES_CTE}, {_KNOWN_COUNTRIES_CTE}
select country_code, country_name, region, sub_region, currency, market_type, false as is_new from dim_country
union all
select left(country, 10), arg_min(country, row_id), 'Unknown', 'Unknown', 'USD', 'Unknown', true
from lines anti join dim_country on country_code = left(country, 10)
where country not in (select name from known) group by 1
"""


def _replay_snapshots_sql(snapshots_sql: str) -> str:
    """Build SQL for the SCD Type 2 stock dimension after applying each symbol's snapshots in date order."""
    tracked_struct = "struct_pack({0}.company_name, {0}.sector_name, {0}.industry, {0}.market_cap_tier)"
    return f"""
with recursive {_COMPANY_LINES_CTE}, {CURRENT_ROWS_CTE},
stored as (select s.*, sector_name from dim_stock s left join dim_sector using (sector_key)),
snapshots as (
    select symbol, snapshot_date, {tracked_struct.format("l")} as incoming,
           row_number() over (partition by symbol order by snapshot_date) as step
    from ({snapshots_sql}) l),
states(symbol, step, held, since, highest, version) as (
    select symbol, 0::bigint, if(s.stock_key is null, null, {tracked_struct.format("s")}), s.effective_from,
           (select max(version)::int from dim_stock d where d.symbol = snapshots.symbol), null::int
    from snapshots left join (from stored semi join current_rows using (stock_key)) s using (symbol) where step = 1
    union all
    select symbol, step, if(opens, incoming, held),
           case when held is null then date '2021-05-06' when opens then snapshot_date else since end,
           case when held is null then greatest(highest, 1) else highest + opens::int end,
           case when held is null then 1 when opens then highest + 1 end
    from (select n.*, held, since, highest,
                 held is null or (incoming is distinct from held and snapshot_date > since) as opens
          from states join snapshots n on n.symbol = states.symbol and n.step = states.step + 1)),
added as (
    select *, lead(since) over (partition by symbol order by step) as next_since from states where version is not null),
endings as (select symbol, min(since) - 1 as last_day from added group by symbol)
select stock_key as old_stock_key, symbol, company_name, sector_name, industry, market_cap_tier, effective_from,
       if(is_current, coalesce(last_day, effective_to), effective_to) as effective_to,
       is_current and last_day is null as is_current, version::int as version
from stored left join endings using (symbol)
union all
select null, symbol, held.*, since, coalesce(next_since - 1, date '9999-12-31'), next_since is null, version from added
"""


LOAD_DIMENSIONS = _replay_snapshots_sql(
    """from lines where symbol is not null
    qualify row_number() over (partition by symbol order by snapshot_date desc, row_id) = 1"""
)

REPLAY_COMPANY_SNAPSHOTS = _replay_snapshots_sql(
    """from lines where symbol is not null
    qualify row_number() over (partition by symbol, snapshot_date order by row_id) = 1"""
)

STREAM_COMPANY_VERSIONS = REPLAY_COMPANY_SNAPSHOTS

APPLY_INDUSTRY_CHANGES = f"""
with {CURRENT_ROWS_CTE},
acting as (
    select c.*, change_date, new_industry
    from industry_changes i join current_rows c on c.symbol = {trim_whitespace("i.symbol")} and change_date > effective_from
    qualify row_number() over (partition by stock_key, change_date order by change_id) = 1),
steps as (
    select stock_key, symbol, company_name, sector_key, industry, version, is_current, effective_from, effective_to
    from dim_stock
    union all
    select stock_key, symbol, company_name, sector_key, new_industry, version, true, change_date, date '9999-12-31'
    from acting)
select stock_key as source_stock_key, symbol, company_name, sector_key, industry,
       (version + row_number() over line - 1)::int as version,
       is_current and lead(effective_from) over line is null as is_current, effective_from,
       coalesce(lead(effective_from) over line - 1, effective_to) as effective_to
from steps window line as (partition by stock_key order by effective_from)
"""
