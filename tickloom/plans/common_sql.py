"""Shared SQL fragments for the DuckDB reference queries used in tests.

The queries expect each dataset to be registered as a view of the same name, and the time zone to be UTC. They
favour readability, using full-series windows and all-pairs joins, and share no logic with the Spark code.
"""


def parse_integer(expr: str, data_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def parse_finite_double(expr: str) -> str:
    is_numeric = rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def json_object_or_null(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def field(key: str) -> str:
    return f"json_extract_string(doc, '$.data.{key}')"


def linear_fit_aggregates(condition: str = "true") -> str:
    """Return the ``intercept``, ``slope`` and ``r_squared`` aggregates for a linear regression of y on x."""
    can_fit = f"{condition} AND regr_count(y, x) >= 3 AND max(x) - min(x) > 1e-9 AND max(y) - min(y) > 1e-9"
    return f"""
        CASE WHEN {can_fit} THEN regr_intercept(y, x) END AS intercept,
        CASE WHEN {can_fit} THEN regr_slope(y, x) END AS slope,
        CASE WHEN {can_fit} THEN regr_r2(y, x) END AS r_squared"""


def time_bucket(timestamp_expr: str, minutes: int = 15) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTE, {timestamp_expr})"


def build_trade_ctes(relation: str) -> str:
    """Build the ``messages``, ``fields`` and ``trades`` CTEs over a relation with a ``payload`` column."""
    return f"""
    texts AS (SELECT *, try(decode(payload)) AS text FROM {relation}),
    messages AS (SELECT *, {json_object_or_null("text")} AS doc FROM texts),
    fields AS (
        SELECT *,
            json_extract_string(doc, '$.stream') AS channel,
            {field("T")} AS ticker,
            {field("i")} AS trade_id,
            {parse_finite_double(field("p"))} AS price,
            {parse_integer(field("x"))} AS exchange_id,
            {parse_integer(field("s"))} AS trade_size,
            {parse_integer(field("t"), "BIGINT")} AS epoch_nanos,
            {" AND ".join(f"{field(key)} IS NOT NULL" for key in "Tpxst")} AS complete
        FROM messages
    ),
    trades AS (SELECT *, make_timestamp(epoch_nanos // 1000)::TIMESTAMPTZ AS date_time FROM fields WHERE complete)"""


TRADES = build_trade_ctes("topic_records")
DEDUPLICATED_TRADES = build_trade_ctes("(SELECT DISTINCT * FROM topic_records)")

PULLED_BARS = """
    pulled AS (
        SELECT DISTINCT pull_id, symbol, pulled_at, bar_time,
            if(isnan(open_price), NULL, open_price) AS open_price,
            if(isnan(high_price), NULL, high_price) AS high_price,
            if(isnan(low_price), NULL, low_price) AS low_price,
            if(isnan(close_price), NULL, close_price) AS close_price,
            volume
        FROM minute_bars
    )"""

BARS = f"""{PULLED_BARS},
    bars AS (
        SELECT *, bar_time::DATE AS bar_day FROM pulled
        QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY pull_id DESC) = 1
    ),
    priced AS (SELECT * FROM bars WHERE close_price > 0)"""


def build_return_ctes(sort_order: str) -> str:
    """Build the CTEs up to ``returns`` and its 15-minute ``grid``, with bars sorted ``ASC`` or ``DESC``."""
    return f"""{BARS},
    all_returns AS (
        SELECT *, row_number() OVER series AS bar_no, lag(close_price) OVER series AS previous_close,
            (close_price - previous_close) / nullif(previous_close, 0) AS sr
        FROM bars WINDOW series AS (PARTITION BY symbol ORDER BY bar_time {sort_order})
    ),
    returns AS (SELECT *, {time_bucket("bar_time")} AS bin_start FROM all_returns WHERE bar_no > 1),
    grid AS (
        SELECT symbol, bar_day,
            unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 15 MINUTE)) AS bin_start
        FROM returns GROUP BY symbol, bar_day
    )"""


RETURNS = build_return_ctes("ASC")

QUARTER_HOUR_RETURNS = f"""{BARS},
    bin_closes AS (
        SELECT symbol, {time_bucket("bar_time")} AS bin_start, arg_max(close_price, bar_time) AS close_price
        FROM priced GROUP BY ALL
    ),
    bin_returns AS (
        SELECT here.symbol, here.bin_start, here.close_price / earlier.close_price - 1 AS r
        FROM bin_closes here JOIN bin_closes earlier
            ON here.symbol = earlier.symbol AND here.bin_start = earlier.bin_start + INTERVAL 15 MINUTE
    )"""

VALID_TRADES = """
    valid AS (
        SELECT * REPLACE (price::DOUBLE AS price), date_time::DATE AS trade_day
        FROM indexed_trades WHERE price > 0 AND trade_size > 0
    )"""

CONTENT_COLUMNS = """ticker, price::FLOAT AS price, exchange_id::BIGINT AS exchange_id,
    trade_size::BIGINT AS trade_size, date_time"""

DOCUMENT_COLUMNS = """ticker, CASE WHEN length(ticker) <= 256 THEN ticker END AS ticker_keyword, price::FLOAT AS price,
    exchange_id::BIGINT AS exchange_id, trade_size::BIGINT AS trade_size, date_time"""
