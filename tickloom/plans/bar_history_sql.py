"""DuckDB reference SQL for the bar history queries."""

from tickloom.plans.common_sql import (
    BARS,
    PULLED_BARS,
    parse_finite_double,
    parse_integer,
    json_object_or_null,
)
from tickloom.plans.trades_sql import MINUTE_BARS_FROM_TRADES
from tickloom.sources.datasets import MINUTE_BARS

_VALUE_COLUMNS = "open_price, high_price, low_price, close_price, volume"


def _extract_entry_field(key: str) -> str:
    return f"json_extract_string(entry, '/{key}')"


_INCOMING_CTE = f"""
    answers AS (SELECT *, json_extract({json_object_or_null("body")}, '/Time Series (1min)') AS series FROM bar_responses),
    entries AS (
        SELECT pull_id, symbol, pulled_at, unnest(json_keys(series)) AS stamp,
            unnest(json_extract(series, '$.*')) AS entry
        FROM answers
    ),
    incoming AS (
        SELECT pull_id, symbol, pulled_at, try_strptime(stamp, '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ AS bar_time,
            {parse_finite_double(_extract_entry_field("1. open"))} AS open_price, {parse_finite_double(_extract_entry_field("2. high"))} AS high_price,
            {parse_finite_double(_extract_entry_field("3. low"))} AS low_price, {parse_finite_double(_extract_entry_field("4. close"))} AS close_price,
            {parse_integer(_extract_entry_field("5. volume"), "BIGINT")} AS volume
        FROM entries WHERE strftime(bar_time, '%Y-%m-%d %H:%M:%S') = stamp
        QUALIFY row_number() OVER (PARTITION BY symbol, stamp ORDER BY pull_id DESC) = 1
    )"""

LOADED_BARS = f"""
WITH {_INCOMING_CTE}
SELECT symbol, bar_time, {_VALUE_COLUMNS}, pull_id FROM incoming
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC) <= 21600
"""

MERGED_BARS = f"""
WITH {BARS}, {_INCOMING_CTE},
decided AS (
    SELECT symbol, bar_time, CASE WHEN old.pulled_at IS NULL THEN 'inserted'
        WHEN new.pulled_at > old.pulled_at THEN if(new.bar IS DISTINCT FROM old.bar, 'updated', 'confirmed')
        ELSE 'kept' END AS outcome
    FROM (SELECT *, [{_VALUE_COLUMNS}] AS bar FROM bars) old
    FULL JOIN (SELECT *, [{_VALUE_COLUMNS}] AS bar FROM incoming) new USING (symbol, bar_time)
)
SELECT symbol, bar_time, {_VALUE_COLUMNS}, pulled_at, outcome
FROM decided JOIN bars USING (symbol, bar_time) WHERE outcome = 'kept'
UNION ALL
SELECT symbol, bar_time, {_VALUE_COLUMNS}, pulled_at, outcome
FROM decided JOIN incoming USING (symbol, bar_time) WHERE outcome <> 'kept'
"""

FAULTY_BARS = f"""
WITH {PULLED_BARS}
SELECT pull_id, symbol, bar_time,
    open_price + high_price + low_price + close_price + volume IS NULL AS has_missing,
    (open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0) IS TRUE AS bad_price,
    (high_price < low_price OR open_price > high_price OR close_price > high_price
        OR open_price < low_price OR close_price < low_price) IS TRUE AS bad_range,
    (volume < 0) IS TRUE AS bad_volume
FROM pulled WHERE has_missing OR bad_price OR bad_range OR bad_volume
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type, count(*) AS row_count,
        count(*) FILTER (NOT is_nan) AS filled_count, count(*) - count({name}) AS null_count,
        count(*) FILTER (is_nan) AS nan_count
    FROM (SELECT *, {f"isnan({name})" if data_type == "double" else f"{name} <> {name}"} AS is_nan FROM minute_bars)
    """ for position, (name, data_type) in enumerate(MINUTE_BARS.types.items(), start=1)
)

FIRST_BARS = f"""
WITH {BARS}
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY bar_time))::INTEGER AS bar_no, bar_time, {_VALUE_COLUMNS}
FROM bars QUALIFY bar_no <= 5
"""

BARS_ON_DAYS_OF_MONTH = f"""
WITH {BARS}
SELECT symbol, bar_time, day(bar_time)::INTEGER AS day_of_month, hour(bar_time)::INTEGER AS hour_of_day,
    close_price, volume
FROM bars WHERE day_of_month IN (19, 20)
"""

REVISION_HISTORY = f"""
WITH {PULLED_BARS},
compared AS (
    SELECT *, [{_VALUE_COLUMNS}] IS DISTINCT FROM lag([{_VALUE_COLUMNS}]) OVER (PARTITION BY symbol, bar_time ORDER BY pull_id)
        AS changed
    FROM pulled
),
numbered AS (
    SELECT *, (sum(changed::INTEGER) OVER (PARTITION BY symbol, bar_time ORDER BY pull_id))::INTEGER AS version_no
    FROM compared
),
versions AS (
    SELECT symbol, bar_time, version_no, {_VALUE_COLUMNS}, min(pull_id) AS from_pull_id, count(*) AS pulls
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (pulls),
    lead(from_pull_id) OVER (PARTITION BY symbol, bar_time ORDER BY version_no) AS until_pull_id, pulls
FROM versions QUALIFY count(*) OVER (PARTITION BY symbol, bar_time) > 1
"""

MISSING_MINUTE_RUNS = """
WITH holes AS (
    SELECT symbol, bar_time - INTERVAL 1 MINUTE AS gap_end,
        lag(bar_time) OVER (PARTITION BY symbol, bar_time::DATE ORDER BY bar_time) + INTERVAL 1 MINUTE AS gap_start
    FROM minute_bars
),
listed AS (SELECT *, generate_series(gap_start, gap_end, INTERVAL 1 MINUTE) AS absent FROM holes)
SELECT symbol, gap_start, gap_end, len(absent)::INTEGER AS missing_minutes,
    len([m FOR m IN absent IF minute(m) % 15 = 0 AND m + INTERVAL 14 MINUTE <= gap_end])::INTEGER AS empty_bins
FROM listed WHERE len(absent) >= 15
"""

REPAIRED_BARS = f"""
WITH {PULLED_BARS},
judged AS (SELECT *, pull_id = max(pull_id) OVER (PARTITION BY symbol, bar_time) AS is_latest FROM pulled),
offers AS (
    SELECT symbol, bar_time, {_VALUE_COLUMNS}, pull_id, if(is_latest, 'latest_pull', 'earlier_pull') AS origin, 1 AS choice
    FROM judged WHERE low_price > 0 AND volume >= 0
        AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price
    UNION ALL BY NAME
    SELECT * EXCLUDE (volume, trades), 'trades' AS origin, 2 AS choice
    FROM ({MINUTE_BARS_FROM_TRADES}) WHERE symbol IN (SELECT symbol FROM pulled)
    UNION ALL BY NAME
    SELECT symbol, bar_time, 'unrepaired' AS origin, 3 AS choice FROM pulled
)
SELECT * EXCLUDE (choice) FROM offers
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY choice, pull_id DESC) = 1
"""
