"""DuckDB reference SQL for the market-wide queries."""

from tickloom.plans.common_sql import QUARTER_HOUR_RETURNS, linear_fit_aggregates

_CORRELATIONS = f"""{QUARTER_HOUR_RETURNS},
    correlations AS (
        SELECT a.symbol, b.symbol AS peer, corr(a.r, b.r) AS correlation, count(*) AS shared_bins
        FROM bin_returns a JOIN bin_returns b ON a.bin_start = b.bin_start AND a.symbol <> b.symbol
        GROUP BY ALL HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
    )"""

MARKET_BETAS = f"""
WITH {QUARTER_HOUR_RETURNS},
points AS (
    SELECT symbol, r AS y, avg(r) OVER (
        PARTITION BY bin_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS x
    FROM bin_returns
),
models AS (SELECT symbol, count(*) AS pairs, {linear_fit_aggregates()} FROM points WHERE x IS NOT NULL GROUP BY symbol)
SELECT symbol, pairs, intercept AS alpha, slope AS beta, r_squared FROM models
"""

MOST_CORRELATED_SYMBOLS = f"""
WITH {_CORRELATIONS}
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer))::INTEGER AS rank_no,
    peer, correlation, shared_bins
FROM correlations QUALIFY rank_no <= 3
"""

SYMBOL_GROUPS = f"""
WITH RECURSIVE {_CORRELATIONS},
linked AS (SELECT symbol, peer FROM correlations WHERE correlation >= 0.6),
reachable AS (
    SELECT DISTINCT symbol, symbol AS member FROM minute_bars
    UNION SELECT reachable.symbol, peer FROM reachable JOIN linked ON member = linked.symbol
)
SELECT symbol, min(member) AS group_name, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.symbol = reachable.symbol) AS links
FROM reachable GROUP BY symbol
"""

BIN_RETURNS = f"WITH {QUARTER_HOUR_RETURNS} FROM bin_returns ORDER BY symbol, bin_start"

PORTFOLIO_RESULTS = f"""
WITH {QUARTER_HOUR_RETURNS},
timed AS (
    SELECT symbol, bin_start::DATE AS trade_day, epoch(bin_start)::BIGINT // 900 % 96 AS clock, r FROM bin_returns
),
days AS (SELECT trade_day, lag(trade_day) OVER (ORDER BY trade_day) AS day_before FROM timed GROUP BY trade_day),
grid AS (FROM days, (SELECT DISTINCT symbol FROM timed), range(97) AS clocks(clock) WHERE day_before IS NOT NULL),
tilted AS (
    SELECT *, signal - avg(signal) OVER bin AS tilt, max(signal) OVER bin - min(signal) OVER bin AS span
    FROM grid LEFT JOIN timed USING (symbol, trade_day, clock)
    LEFT JOIN (SELECT symbol, trade_day AS day_before, clock, r AS signal FROM timed) USING (symbol, day_before, clock)
    WINDOW bin AS (PARTITION BY trade_day, clock)
),
weighted AS (
    SELECT *, coalesce(if(span > 1e-9, tilt / sum(abs(tilt)) OVER (PARTITION BY trade_day, clock), 0), 0) AS weight
    FROM tilted
),
traded AS (
    SELECT *, abs(weight - lag(weight, 1, 0) OVER (PARTITION BY symbol, trade_day ORDER BY clock)) AS change
    FROM weighted
),
daily AS (
    SELECT trade_day, sum(weight * coalesce(r, 0)) AS gross_return, sum(change) AS turnover,
        gross_return - 0.0001 * turnover AS net_return
    FROM traded GROUP BY trade_day
)
SELECT *, product(1 + net_return) OVER (ORDER BY trade_day) AS equity FROM daily
"""
