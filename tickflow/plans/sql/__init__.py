"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant computes the rows of the query it is named after from the
input tables registered as views under their own names.  The test-suite runs
them with DuckDB and compares the results with the Spark jobs.  They restate
the rules (JSON types, the feed's time format); the weights of the forecast
kernels come from the library.
"""

from __future__ import annotations

import numpy as np

# Records decoded by the tick rules: payload text, JSON object check, asset,
# time and USD rate; one row per input row.  {source} yields record_seq,
# arrived_at and payload (the JSON text without its trailing newline).
_DECODE_TEMPLATE = r"""
with payloads as ({source}),
parsed as (
    select *, case when json_valid(payload) then payload::json end as j from payloads
),
fields as (
    select record_seq, arrived_at, payload,
        j is not null and json_type(j) = 'OBJECT' as is_object,
        case when json_type(j, '$.time.updated') = 'VARCHAR' then json_extract_string(j, '$.time.updated') end as time_text,
        case when json_type(j, '$.asset') = 'VARCHAR' then json_extract_string(j, '$.asset') end as asset_text,
        case when json_type(j, '$.bpi.USD.rate_float') in ('BIGINT', 'UBIGINT', 'DOUBLE')
             then json_extract(j, '$.bpi.USD.rate_float')::double end as usd_rate
    from parsed
),
timed as (
    select *,
        nullif(upper(regexp_replace(asset_text, '^\s+|\s+$', '', 'g')), '') as asset,
        case when regexp_full_match(time_text,
            '(?i:(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)) ([0-9]{{1,2}}), ([0-9]{{4}}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]) (UTC|GMT)')
        then try_cast(
            regexp_extract(time_text, ', ([0-9]{{4}}) ', 1) || '-' ||
            lpad(cast((instr('janfebmaraprmayjunjulaugsepoctnovdec', lower(substr(time_text, 1, 3))) + 2) // 3 as varchar), 2, '0') || '-' ||
            lpad(regexp_extract(time_text, '^[A-Za-z]{{3}} ([0-9]{{1,2}}),', 1), 2, '0') || ' ' ||
            regexp_extract(time_text, ' ([0-9:]{{8}}) ', 1) as timestamp)
        end as ts
    from fields
),
decoded as (
    select *,
        case when not is_object then 'not_json' when asset is null then 'no_asset'
             when ts is null then 'bad_time' when usd_rate is null then 'no_rate' end as reason
    from timed
),
tick_records as (
    select asset, ts, usd_rate as rate, record_seq, arrived_at from decoded where reason is null
),
ticks as (
    select asset, ts, rate, min(record_seq) as seq from tick_records group by asset, ts, rate
)
"""

DECODED_RECORDS = _DECODE_TEMPLATE.format(
    source="select record_seq, timezone('UTC', arrived_at) as arrived_at, "
    "regexp_replace(decode(data), '\\n$', '') as payload from quote_records"
)

NORMALIZE_QUOTE_LAKE = DECODED_RECORDS + """
select asset, ts, rate, seq, cast(ts as date) as date, month(ts) as month, day(ts) as day, hour(ts) as hour
from ticks
"""

DAILY_STATS = DECODED_RECORDS + """
select asset, cast(ts as date) as date, avg(rate) as mean_rate, max(rate) as max_rate, min(rate) as min_rate
from ticks group by all
"""

DAILY_STATS_WITH_REPEATS = DECODED_RECORDS + """
select asset, cast(ts as date) as date, count(*) as n_records, avg(rate) as mean_rate,
       max(rate) as max_rate, min(rate) as min_rate
from tick_records group by all
"""

HOURLY_STATS_ALL = DECODED_RECORDS + """
select asset, cast(ts as date) as date, hour(ts) as hour, count(*) as n_ticks, avg(rate) as mean_rate,
       max(rate) as max_rate, min(rate) as min_rate
from ticks group by all
"""

HOURLY_STATS = DECODED_RECORDS + """
, hourly as (
    select asset, cast(ts as date) as date, hour(ts) as hour, avg(rate) as mean_rate,
           max(rate) as max_rate, min(rate) as min_rate
    from ticks group by all
)
select asset, date, hour, mean_rate, max_rate, min_rate from hourly
qualify row_number() over (partition by asset order by date desc, hour desc) <= 24
"""

SERIES_INVENTORY = DECODED_RECORDS + """
select asset, min(ts) as first_ts, max(ts) as last_ts, count(*) as n_ticks,
       count(distinct cast(ts as date)) as n_days
from ticks group by asset
"""

LATEST_QUOTE_PER_ASSET = DECODED_RECORDS + """
select asset, ts, rate, seq from ticks
qualify row_number() over (partition by asset order by ts desc, rate desc) = 1
"""

WINDOW_SUMMARY = DECODED_RECORDS + """
select asset, cast(least(count(*), 60) as integer) as n, max(ts) as as_of from ticks group by asset
"""

LATEST_TICKS_VIEW = DECODED_RECORDS + """
select asset, cast(1 - row_number() over (partition by asset order by ts desc, rate desc) as integer) as position, ts, rate
from ticks
qualify row_number() over (partition by asset order by ts desc, rate desc) <= 60
"""

TICK_REPEAT_REPORT = DECODED_RECORDS + """
, per_time as (
    select asset, ts, count(*) as c, count(distinct rate) as rates from tick_records group by asset, ts
)
select asset, sum(c) as tick_records, sum(rates) as distinct_ticks, sum(c) - sum(rates) as repeats,
       count(*) filter (where rates >= 2) as multi_rate_times
from per_time group by asset
"""

QUOTE_QUALITY_REPORT = DECODED_RECORDS + """
, once as (select distinct record_seq, arrived_at, coalesce(reason, 'ok') as outcome from decoded)
select cast(arrived_at as date) as arrival_date, outcome, count(*) as records from once group by all
"""

LATE_ARRIVAL_REPORT = DECODED_RECORDS + """
, once as (select distinct record_seq, arrived_at, ts from tick_records)
select cast(arrived_at as date) as arrival_date, count(*) as records,
       count(*) filter (where epoch_us(arrived_at) - epoch_us(ts) > 3600000000) as late_records,
       cast(floor(max(epoch_us(arrived_at) - epoch_us(ts)) / 1000000) as bigint) as max_delay_seconds
from once group by all
"""

TICK_GAP_REPORT = DECODED_RECORDS + """
, times as (select distinct asset, ts from ticks),
gaps as (select asset, lag(ts) over (partition by asset order by ts) as gap_start, ts as gap_end from times)
select asset, gap_start, gap_end, cast((epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 as bigint) as gap_seconds
from gaps where epoch_us(gap_end) - epoch_us(gap_start) > 300000000
"""

POLL_ERROR_SUMMARY = """
select poller, cast(timezone('UTC', requested_at) as date) as date, status, count(*) as polls,
       avg(elapsed_ms) as mean_elapsed_ms
from poll_responses group by all
"""

HOURLY_STATS_WITH_REPEATS = DECODED_RECORDS + """
, hourly as (
    select asset, cast(ts as date) as date, hour(ts) as hour, count(*) as n_records, avg(rate) as mean_rate,
           max(rate) as max_rate, min(rate) as min_rate
    from tick_records group by all
)
select * from hourly
qualify row_number() over (partition by asset order by date desc, hour desc) <= 24
"""

ROLLING_FEATURES = DECODED_RECORDS + """
select asset, ts, rate,
    avg(rate) over w31 as rolling_mean,
    stddev_samp(rate) over w31 as rolling_std,
    lead(rate) over w as target
from ticks
window w as (partition by asset order by ts, rate),
       w31 as (partition by asset order by ts, rate rows between 30 preceding and current row)
"""

LAST_DAY_VIEW = DECODED_RECORDS + """
select asset, ts, rate, avg(rate) over (partition by asset order by ts, rate rows between 30 preceding and current row) as rolling_mean
from ticks
qualify row_number() over (partition by asset order by ts desc, rate desc) <= 1440
"""

LAST_WEEK_VIEW = DECODED_RECORDS + """
select asset, ts, rate, avg(rate) over (partition by asset order by ts, rate rows between 30 preceding and current row) as rolling_mean
from ticks
qualify row_number() over (partition by asset order by ts desc, rate desc) <= 10080
"""

ROLLING_TIME_MEAN = DECODED_RECORDS + """
select asset, ts, rate,
    avg(rate) over w as time_mean,
    count(*) over w as n_in_frame
from ticks
window w as (partition by asset order by epoch_us(ts) range between 1799999999 preceding and current row)
"""

CURRENCY_TICKS = DECODED_RECORDS + """
, cur as (
    select d.record_seq, d.asset, d.ts, k.currency,
        json_type(d.payload::json, '$.bpi."' || k.currency || '".rate_float') as t,
        json_extract(d.payload::json, '$.bpi."' || k.currency || '".rate_float') as v
    from decoded d, unnest(json_keys(d.payload::json, '$.bpi')) as k(currency)
    where d.is_object and d.asset is not null and d.ts is not null
      and json_type(d.payload::json, '$.bpi') = 'OBJECT'
)
select asset, currency, ts, v::double as rate, min(record_seq) as seq
from cur where t in ('BIGINT', 'UBIGINT', 'DOUBLE')
group by asset, currency, ts, v::double
"""

LATEST_RATE_PER_CURRENCY = CURRENCY_TICKS.replace(
    "select asset, currency, ts, v::double as rate, min(record_seq) as seq",
    ", ct as (select asset, currency, ts, v::double as rate",
).replace(
    "group by asset, currency, ts, v::double\n",
    ")\nselect asset, currency, ts, rate from ct\n"
    "qualify row_number() over (partition by asset, currency order by ts desc, rate desc) = 1\n",
)

USD_QUOTE_EXTRACT = DECODED_RECORDS + """
select record_seq, time_text, asset_text, usd_rate from decoded where is_object
"""

QUOTE_TIME_PARSE = DECODED_RECORDS + """
select distinct time_text, ts from timed where is_object and time_text is not null
"""

TICK_LOG_INGEST = r"""
with parts as (
    select log_file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) as f from tick_log
)
select log_file, line_no,
    try_cast(f[1] as timestamp) as ts, cast(f[2] as double) as rate
from parts
where len(f) = 2
  and regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  and regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?')
  and try_cast(f[1] as timestamp) is not null
"""

PROJECTION_TABLE = """
with log as (
    select distinct batch_id, timezone('UTC', published_at) as published_at, asset, timezone('UTC', as_of) as as_of,
           horizon, forecast, window_n
    from projection_log
),
newest as (select asset, max(batch_id) as batch_id from log group by asset)
select l.asset, l.batch_id, max(published_at) as published_at, arg_max(as_of, published_at) as as_of,
    any_value(forecast) filter (where horizon = 1) as p1,
    any_value(forecast) filter (where horizon = 5) as p5,
    any_value(forecast) filter (where horizon = 10) as p10
from log l join newest n on l.asset = n.asset and l.batch_id = n.batch_id
group by l.asset, l.batch_id
"""

FORECAST_ACTUAL_PAIRS = DECODED_RECORDS + """
, finite as (
    select batch_id, timezone('UTC', published_at) as published_at, asset, timezone('UTC', as_of) as as_of, horizon, forecast
    from projection_log
    where forecast is not null and not isnan(forecast) and not isinf(forecast)
),
proj as (
    select asset, as_of, horizon, arg_max(forecast, (published_at, batch_id, forecast)) as forecast
    from finite group by all
),
targets as (select *, as_of + to_minutes(horizon) as target_ts from proj),
firsts as (select asset, ts, min(rate) as rate from ticks group by asset, ts)
select t.asset, t.as_of, t.horizon, t.forecast, t.target_ts, f.ts as actual_ts, f.rate as actual
from targets t asof left join firsts f on t.asset = f.asset and f.ts >= t.target_ts
"""

POLL_RESPONSE_INGEST = _DECODE_TEMPLATE.format(
    source="select poll_id as record_seq, timezone('UTC', requested_at) as arrived_at, regexp_replace(body, '\\n$', '') as payload "
    "from poll_responses where status = 200"
) + """
select asset, ts, rate, count(*) as polls, min(record_seq) as first_poll_id, min(arrived_at) as first_requested_at
from tick_records group by asset, ts, rate
"""

# Tick log lines that are ticks: file, line number, UTC time and rate.
LOG_TICKS = r"""
log_parts as (
    select log_file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) as f from tick_log
),
log_ticks as (
    select log_file, line_no, try_cast(f[1] as timestamp) as ts, cast(f[2] as double) as rate
    from log_parts
    where len(f) = 2
      and regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      and regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?')
      and try_cast(f[1] as timestamp) is not null
)
"""

MERGE_LOG_AND_QUOTE_TICKS = DECODED_RECORDS + "," + LOG_TICKS + r"""
, merged as (
    select upper(regexp_extract(log_file, '([^/]*)-USD\.tsv$', 1)) as asset, ts, rate, true as l, false as s from log_ticks
    union all
    select asset, ts, rate, false, true from tick_records
)
select asset, ts, rate, bool_or(l) as from_log, bool_or(s) as from_stream from merged group by all
"""

MULTI_CURRENCY_DAILY_STATS = CURRENCY_TICKS.replace(
    "select asset, currency, ts, v::double as rate, min(record_seq) as seq",
    ", ct as (select asset, currency, ts, v::double as rate",
).replace(
    "group by asset, currency, ts, v::double\n",
    "group by asset, currency, ts, v::double)\n"
    "select asset, currency, cast(ts as date) as date, avg(rate) as mean_rate, max(rate) as max_rate,\n"
    "       min(rate) as min_rate from ct group by all\n",
)

HIGH_LOW_VIEW = DECODED_RECORDS + """
, daily as (
    select 'day' as grain, asset, cast(ts as date) as date, cast(null as integer) as hour, avg(rate) as mean_rate,
           max(rate) as max_rate, min(rate) as min_rate
    from ticks group by all
),
hourly as (
    select 'hour' as grain, asset, cast(ts as date) as date, cast(hour(ts) as integer) as hour, avg(rate) as mean_rate,
           max(rate) as max_rate, min(rate) as min_rate
    from ticks group by asset, cast(ts as date), hour(ts)
    qualify row_number() over (partition by asset order by date desc, hour desc) <= 24
),
merged as (select * from daily union all select * from hourly)
select grain, asset,
    cast(1 - row_number() over (partition by grain, asset order by date desc, hour desc nulls last) as integer) as period,
    date, hour, mean_rate, max_rate, min_rate
from merged
"""

TRAINING_ARRAYS = DECODED_RECORDS + """
, recent as (
    select * from ticks qualify row_number() over (partition by asset order by ts desc, rate desc) <= 60
)
select asset, max(ts) as as_of, cast(count(*) as integer) as n, list(rate order by ts, rate) as rates
from recent group by asset
"""

HISTORY_WINDOWS = DECODED_RECORDS + """
select asset, ts as end_ts, rate as end_rate,
    list(rate) over (partition by asset order by ts, rate rows between 59 preceding and current row) as rates
from ticks
qualify row_number() over (partition by asset order by ts, rate) >= 60
"""

ROLLING_FEATURES_LITERAL = DECODED_RECORDS + """
select asset, ts, cast(day(ts) as integer) as day, cast(hour(ts) as integer) as hour, rate,
    avg(rate) over w31 as rolling_mean,
    stddev_samp(rate) over w31 as rolling_std,
    lead(rate) over w as target
from tick_records
window w as (partition by asset, day(ts), hour(ts) order by ts, rate, record_seq),
       w31 as (partition by asset, day(ts), hour(ts) order by ts, rate, record_seq rows between 30 preceding and current row)
"""

PROJECTION_REPUBLISH_REPORT = """
with batches as (
    select asset, batch_id, max(as_of) as as_of from projection_log group by all
),
idle as (
    select asset, count(*) as batches,
        count(*) filter (where as_of = prev) as idle_batches
    from (select *, lag(as_of) over (partition by asset order by batch_id) as prev from batches)
    group by asset
),
rows_ as (select asset, count(*) as n from projection_log group by asset),
distinct_rows as (
    select asset, count(*) as n, count(*) filter (where forecast is null or isnan(forecast)) as failed
    from (select distinct * from projection_log) group by asset
)
select i.asset, i.batches, i.idle_batches, r.n - d.n as repeated_rows, d.failed
from idle i join rows_ r using (asset) join distinct_rows d using (asset)
"""

FORECAST_ACCURACY_REPORT = FORECAST_ACTUAL_PAIRS.replace(
    "select t.asset, t.as_of, t.horizon, t.forecast, t.target_ts, f.ts as actual_ts, f.rate as actual\n"
    "from targets t asof left join firsts f on t.asset = f.asset and f.ts >= t.target_ts\n",
    ", pairs as (\n"
    "select t.asset, t.horizon, t.forecast, f.rate as actual\n"
    "from targets t asof join firsts f on t.asset = f.asset and f.ts >= t.target_ts)\n"
    "select asset, horizon, count(*) as n, sqrt(avg((forecast - actual) * (forecast - actual))) as rmse,\n"
    "       avg(forecast - actual) as bias from pairs group by all\n",
)

ROLLING_JOIN_LITERAL = ROLLING_FEATURES_LITERAL.replace(
    "select asset, ts, cast(day(ts) as integer) as day",
    ", literal as (select asset, ts, cast(day(ts) as integer) as day",
) + """)
select t.asset, t.ts, t.rate, l.rolling_mean
from tick_records t join literal l on t.asset = l.asset and t.ts = l.ts
"""

TICK_LOG_EXPORT = DECODED_RECORDS + """
select asset, ts, rate, strftime(ts, '%Y-%m-%d %H:%M:%S') || chr(9) || cast(rate as varchar) as line from ticks
"""

NORMALIZE_LATE_DATES = DECODED_RECORDS + """
, touched as (
    select distinct cast(ts as date) as date from tick_records where arrived_at > timestamp '2025-04-14 00:00:00'
)
select asset, ts, rate, seq, cast(ts as date) as date from ticks where cast(ts as date) in (select date from touched)
"""

INCREMENTAL_VIEW_REFRESH = DECODED_RECORDS + """
, arrivals as (
    select asset, ts, rate, min(arrived_at) <= timestamp '2025-04-14 01:00:00' as known from tick_records group by all
)
select asset, cast(ts as date) as date, count(*) filter (known) as n_before, count(*) as n_after,
       avg(rate) filter (known) as mean_before, avg(rate) as mean_after,
       max(rate) filter (known) as max_before, max(rate) as max_after,
       min(rate) filter (known) as min_before, min(rate) as min_after
from arrivals group by all having n_after > n_before
"""

STREAM_LATEST_WINDOW = LATEST_TICKS_VIEW

STREAM_HOURLY_STATS = HOURLY_STATS_ALL

STREAM_DAILY_STATS = DAILY_STATS

STREAM_QUOTE_QUARANTINE = DECODED_RECORDS + """
select distinct record_seq, arrived_at, reason, payload from decoded where reason is not null
"""

STREAM_RAW_ARCHIVE = DECODED_RECORDS + """
select distinct record_seq, cast(year(arrived_at) as integer) as year, cast(month(arrived_at) as integer) as month,
       cast(day(arrived_at) as integer) as day, cast(hour(arrived_at) as integer) as hour, payload as line
from decoded
"""

STREAM_REPLAY_WARMUP = DECODED_RECORDS + """
, since as (select max(arrived_at) - interval 1 hour as s from payloads),
recent as (select distinct asset, ts, rate from tick_records where ts >= (select s from since))
select asset, cast(1 - row_number() over (partition by asset order by ts desc, rate desc) as integer) as position, ts, rate
from recent
qualify row_number() over (partition by asset order by ts desc, rate desc) <= 60
"""

PUBLISH_BATCH_VIEWS = DECODED_RECORDS + """
, per_asset as (
    select asset, count(*) as n_ticks, count(distinct cast(ts as date)) as n_days,
           count(distinct (cast(ts as date), hour(ts))) as n_hours
    from ticks group by asset
)
select 'daily' as view, asset, n_days as n_rows from per_asset
union all select 'hourly', asset, least(n_hours, 24) from per_asset
union all select 'last_week', asset, least(n_ticks, 10080) from per_asset
union all select 'last_day', asset, least(n_ticks, 1440) from per_asset
"""

READ_PUBLISHED_VIEW = DAILY_STATS

PROJECTION_DATA_AUDIT = DECODED_RECORDS + """
, arrivals as (select asset, ts, rate, min(arrived_at) as arrived_at from tick_records group by all),
log as (
    select distinct asset, batch_id, horizon, timezone('UTC', published_at) as published_at,
        timezone('UTC', as_of) as as_of, window_n
    from projection_log
)
select l.asset, l.batch_id, l.horizon, l.published_at, l.as_of, l.window_n, max(a.ts) as known_ts,
    cast(least(count(a.ts), 60) as integer) as known_n,
    cast(floor((epoch_us(max(a.ts)) - epoch_us(l.as_of)) / 1000000) as bigint) as lag_seconds
from log l left join arrivals a on a.asset = l.asset and a.arrived_at <= l.published_at
group by l.asset, l.batch_id, l.horizon, l.published_at, l.as_of, l.window_n
"""

POLL_BACKFILL = f"""
select p.asset, p.ts, p.rate, p.first_poll_id as poll_id,
    encode(trim(regexp_replace(r.body, '[\\r\\n]+', ' ', 'g')) || chr(10)) as payload
from ({POLL_RESPONSE_INGEST}) p
anti join ({NORMALIZE_QUOTE_LAKE}) q on p.asset = q.asset and p.ts = q.ts
join poll_responses r on r.poll_id = p.first_poll_id
"""

RELATIONAL_QUOTE_TABLES = CURRENCY_TICKS[: CURRENCY_TICKS.rindex("select asset, currency")] + """
, entries as (
    select c.asset, c.ts, c.currency, c.v::double as rate,
        case when json_type(d.payload::json, '$.source') = 'VARCHAR' then json_extract_string(d.payload::json, '$.source') end as source,
        case when json_type(d.payload::json, '$.disclaimer') = 'VARCHAR'
             then json_extract_string(d.payload::json, '$.disclaimer') end as disclaimer
    from cur c join (select distinct record_seq, payload from decoded) d using (record_seq)
    where c.t in ('BIGINT', 'UBIGINT', 'DOUBLE')
)
select 'quotes' as table_name, count(*) as n_rows from (select distinct asset, ts, source, disclaimer from entries)
union all select 'rates', count(*) from (select distinct asset, ts, source, disclaimer, currency, rate from entries)
union all select 'currencies', count(distinct currency) from entries
union all select 'notices', count(distinct disclaimer) from entries
"""

QUOTE_REVISION_HISTORY = DECODED_RECORDS + """
, first as (select asset, ts, rate, min(timezone('UTC', arrived_at)) as known_from from tick_records group by all)
select asset, ts, rate, cast(row_number() over w as integer) as version, known_from, lead(known_from) over w as replaced_at
from first window w as (partition by asset, ts order by known_from, rate)
"""

REGULAR_MINUTE_SERIES = DECODED_RECORDS + """
, span as (select asset, min(ts) as first_ts, max(ts) as last_ts from ticks group by asset),
minutes as (
    select asset, unnest(generate_series(date_trunc('minute', first_ts), last_ts + interval 5 minutes, interval 1 minute)) as minute
    from span
),
newest as (select asset, ts, max(rate) as rate from ticks group by all)
select m.asset, m.minute, t.rate, t.ts as tick_ts
from minutes m asof join newest t on m.asset = t.asset and m.minute >= t.ts
where m.minute - t.ts <= interval 300 seconds
"""

POLLER_OUTAGE_REPORT = """
with attempts as (
    select *, coalesce(status = 200, false) as ok,
        count(*) filter (where status = 200) over (partition by poller order by requested_at, poll_id) as successes
    from poll_responses
),
failures as (select * from attempts where not ok),
runs as (
    select poller, successes, min(requested_at) as outage_start, arg_min(poll_id, (requested_at, poll_id)) as first_poll_id,
        count(*) as failed_polls
    from failures group by all
),
ended as (
    select r.*, a.requested_at as outage_end
    from runs r left join attempts a on a.ok and a.poller = r.poller and a.successes = r.successes + 1
),
missed as (select distinct poller, successes, endpoint from failures)
select e.poller, e.first_poll_id, timezone('UTC', e.outage_start) as outage_start, timezone('UTC', e.outage_end) as outage_end,
    e.failed_polls, count(*) as missed_endpoints,
    count(*) filter (where exists (
        select 1 from poll_responses o
        where o.status = 200 and o.endpoint = m.endpoint and o.poller <> e.poller and o.requested_at >= e.outage_start
            and (e.outage_end is null or o.requested_at < e.outage_end)
    )) as covered_endpoints
from ended e join missed m using (poller, successes) group by all
"""


def _chart_page(page: str, view: str, ts: str, lines: dict[str, str]) -> str:
    """The lines of one charting page, drawn from the rows of a view."""
    first = next(iter(lines.values()))
    return " union all ".join(
        f"select '{page}' as page, asset, '{line}' as line, list(row({ts}, {column}) order by {ts}, {first}) as points "
        f"from ({view}) group by asset"
        for line, column in lines.items()
    )


_STATISTICS = {"mean": "mean_rate", "max": "max_rate", "min": "min_rate"}
PUBLISH_CHART_PAGES = " union all ".join([
    _chart_page("daily", DAILY_STATS, "date::timestamp", _STATISTICS),
    _chart_page("hourly", HOURLY_STATS, "(date::timestamp + to_hours(hour))", _STATISTICS),
    _chart_page("last_day", LAST_DAY_VIEW, "ts", {"rate": "rate", "rolling_mean": "rolling_mean"}),
    _chart_page("last_week", LAST_WEEK_VIEW, "ts", {"rate": "rate", "rolling_mean": "rolling_mean"}),
    _chart_page("latest", LATEST_TICKS_VIEW, "ts", {"rate": "rate"}),
])


def all_sql() -> dict[str, str]:
    """Every reference query, by the name of the query it states."""
    return {
        name.lower(): text
        for name, text in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(text, str)
        and name not in ("DECODED_RECORDS", "LOG_TICKS")
    }
