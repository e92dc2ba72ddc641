"""Plain-SQL statements of what the jobs return, for DuckDB over the landed tables.

Each constant is one self-contained statement over views named after the
landed tables (``price_bars``, ``macro_points`` ...). They state results
independently of the Spark plans and serve as test oracles; doubles are
compared with a tolerance. Constants are named after the job they describe.
"""

from __future__ import annotations

# NaN is matched by its text form: DuckDB's isnan misses some NaN bit patterns
# read from Parquet.
# Stored prices -> cleaned bars -> returns -> volatility -> per-ticker regimes.
PANEL_CTES = """
bars AS (
  SELECT ingest_seq, ticker, date,
    CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan' THEN NULL ELSE open END AS open,
    CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan' THEN NULL ELSE high END AS high,
    CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan' THEN NULL ELSE low END AS low,
    CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE close END AS close,
    CASE WHEN lower(CAST(adj_close AS VARCHAR)) LIKE '%nan' THEN NULL ELSE adj_close END AS adj_close,
    volume
  FROM price_bars
),
stored AS (
  SELECT date, ticker, open, high, low, close, adj_close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY ingest_seq DESC) AS rn
    FROM bars WHERE close IS NOT NULL
  ) WHERE rn = 1
),
valid AS (
  SELECT * FROM stored
  WHERE high IS NOT NULL AND low IS NOT NULL AND low <= high
    AND (open IS NULL OR open BETWEEN low AND high)
    AND (close IS NULL OR close BETWEEN low AND high)
),
filled AS (
  SELECT date, ticker,
    last_value(open IGNORE NULLS) OVER w AS open,
    last_value(high IGNORE NULLS) OVER w AS high,
    last_value(low IGNORE NULLS) OVER w AS low,
    last_value(close IGNORE NULLS) OVER w AS close,
    last_value(adj_close IGNORE NULLS) OVER w AS adj_close,
    last_value(volume IGNORE NULLS) OVER w AS volume
  FROM valid
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
clean AS (SELECT * FROM filled WHERE adj_close > 0),
rets AS (
  SELECT date, ticker,
    adj_close / lag(adj_close) OVER p - 1 AS daily_return,
    ln(adj_close / lag(adj_close) OVER p) AS log_return,
    lag(adj_close) OVER p AS prev
  FROM clean
  WINDOW p AS (PARTITION BY ticker ORDER BY date)
),
returns AS (SELECT date, ticker, daily_return, log_return FROM rets WHERE prev IS NOT NULL),
vol0 AS (
  SELECT date, ticker, count(daily_return) OVER w30 AS n,
    stddev_samp(daily_return) OVER w30 * sqrt(252) AS sd
  FROM returns
  WINDOW w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
volatility AS (SELECT date, ticker, sd AS rolling_vol FROM vol0 WHERE n = 30),
vranked AS (
  SELECT ticker, rolling_vol AS v, row_number() OVER (PARTITION BY ticker ORDER BY rolling_vol) - 1 AS rk,
    count(*) OVER (PARTITION BY ticker) AS n
  FROM volatility
),
thr AS (SELECT ticker, {q33} AS lower, {q66} AS upper FROM vranked GROUP BY ticker, n),
regimes AS (
  SELECT v.date, v.ticker, v.rolling_vol,
    CASE WHEN v.rolling_vol < t.lower THEN 'Normal' WHEN v.rolling_vol < t.upper THEN 'Elevated'
         ELSE 'Stress' END AS regime
  FROM volatility v JOIN thr t USING (ticker)
)
"""


def quantile(num: int, den: int, v: str = "v", rk: str = "rk", n: str = "n") -> str:
    """Aggregate expression: quantile ``num/den`` of ``v`` over a group ranked 0.. by ``rk``.

    The position ``(n - 1) * num / den`` is split in integer arithmetic, so a
    position that lands on a rank takes that value exactly.
    """
    scaled = f"(({n} - 1) * {num})"
    k = f"({scaled} // {den})"
    lo = f"max(CASE WHEN {rk} = {k} THEN {v} END)"
    hi = f"coalesce(max(CASE WHEN {rk} = {k} + 1 THEN {v} END), {lo})"
    frac = f"(CAST({scaled} % {den} AS DOUBLE) / CAST({den} AS DOUBLE))"
    return f"(CASE WHEN {scaled} % {den} = 0 THEN {lo} ELSE {lo} + ({hi} - {lo}) * {frac} END)"


def with_panel(select: str, extra: str = "") -> str:
    """A statement over the panel CTEs, with optional extra CTEs after them."""
    panel = PANEL_CTES.replace("{q33}", quantile(33, 100)).replace("{q66}", quantile(66, 100))
    ctes = panel.strip() + ("," + extra.strip() if extra else "")
    return "WITH " + ctes + "\n" + select.strip()


PRICE_INGEST = with_panel("SELECT * FROM stored")
RETURNS_REFRESH = with_panel("SELECT * FROM returns")
VOLATILITY_REFRESH = with_panel("SELECT * FROM volatility")
MARKET_VOLATILITY = with_panel("SELECT date, avg(rolling_vol) AS market_vol FROM volatility GROUP BY date")
REGIME_COUNTS = with_panel(
    "SELECT date, regime, count(*) AS ticker_count FROM regimes WHERE regime IS NOT NULL GROUP BY date, regime"
)
MARKET_OVERVIEW = with_panel(
    """
SELECT a.date, a.avg_rolling_vol, m.regime AS market_regime
FROM (SELECT date, avg(rolling_vol) AS avg_rolling_vol FROM regimes GROUP BY date) a
JOIN (
  SELECT date, regime FROM (
    SELECT date, regime, row_number() OVER (PARTITION BY date ORDER BY n DESC, regime) AS rn
    FROM (SELECT date, regime, count(*) AS n FROM regimes WHERE regime IS NOT NULL GROUP BY date, regime)
  ) WHERE rn = 1
) m USING (date)
"""
)
CURRENT_OVERVIEW = f"SELECT * FROM ({MARKET_OVERVIEW}) o WHERE o.date = (SELECT max(date) FROM ({MARKET_OVERVIEW}))"
LATEST_VOLATILITY = with_panel(
    """
SELECT ticker, date, rolling_vol, regime FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM regimes
) WHERE rn = 1
"""
)
LATEST_REGIME = with_panel(
    """
SELECT date, regime, market_vol, ticker_count FROM (
  SELECT date, regime, count(*) AS ticker_count, avg(rolling_vol) AS market_vol
  FROM regimes WHERE date = (SELECT max(date) FROM regimes) GROUP BY date, regime
) ORDER BY ticker_count DESC, regime ASC NULLS LAST LIMIT 1
"""
)
GLOBAL_THRESHOLDS_CTE = f"""
granked AS (
  SELECT rolling_vol AS v, row_number() OVER (ORDER BY rolling_vol) - 1 AS rk, count(*) OVER () AS n FROM volatility
),
gthr AS (SELECT {quantile(33, 100)} AS lower, {quantile(66, 100)} AS upper FROM granked GROUP BY n)
"""
REGIME_THRESHOLDS = with_panel("SELECT lower, upper FROM gthr", GLOBAL_THRESHOLDS_CTE)
GLOBAL_PERCENTILE_REGIMES = with_panel(
    """
SELECT v.date, v.ticker, v.rolling_vol,
  CASE WHEN v.rolling_vol < g.lower THEN 'Normal' WHEN v.rolling_vol < g.upper THEN 'Elevated' ELSE 'Stress' END AS regime
FROM volatility v, gthr g
""",
    GLOBAL_THRESHOLDS_CTE,
)
TICKER_SHARPE = with_panel(
    """
SELECT ticker, CASE WHEN stddev_samp(daily_return) > 0
  THEN avg(daily_return) / stddev_samp(daily_return) * sqrt(252) END AS sharpe
FROM returns GROUP BY ticker
"""
)
CUMULATIVE_RETURNS = with_panel(
    """
SELECT ticker, date, exp(sum(ln(1 + daily_return)) OVER (PARTITION BY ticker ORDER BY date
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS growth
FROM returns
"""
)
TICKER_DRAWDOWN = with_panel(
    """
SELECT ticker, date, drawdown, min(drawdown) OVER (PARTITION BY ticker) AS max_drawdown FROM (
  SELECT ticker, date, adj_close / max(adj_close) OVER (PARTITION BY ticker ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
  FROM clean
)
"""
)
BAR_QUALITY_REPORT = with_panel(
    """
SELECT l.ticker, l.landed, l.no_close,
  coalesce(s.stored, 0) AS stored, coalesce(s.invalid_range, 0) AS invalid_range,
  coalesce(s.non_positive, 0) AS non_positive, coalesce(s.kept, 0) AS kept
FROM (SELECT ticker, count(*) AS landed, count(*) FILTER (WHERE close IS NULL) AS no_close FROM bars GROUP BY ticker) l
LEFT JOIN (
  SELECT st.ticker, count(*) AS stored,
    count(*) - count(v.ticker) AS invalid_range,
    count(v.ticker) - count(c.ticker) AS non_positive,
    count(c.ticker) AS kept
  FROM stored st
  LEFT JOIN valid v ON v.ticker = st.ticker AND v.date = st.date
  LEFT JOIN clean c ON c.ticker = st.ticker AND c.date = st.date
  GROUP BY st.ticker
) s USING (ticker)
"""
)

# Stock dimension, validated holdings and portfolio return series.
NORM = "NULLIF(upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '')"
PORTFOLIO_CTES = f"""
ulines AS (SELECT *, {NORM.format(c="ticker")} AS norm FROM universe_rows),
uclass AS (
  SELECT *, CASE WHEN norm IS NULL THEN 'missing_ticker'
    WHEN count(*) OVER (PARTITION BY file_name, norm) > 1 THEN 'duplicate_ticker' END AS reason
  FROM ulines
),
stocks AS (
  SELECT ticker, name, sector, industry FROM (
    SELECT norm AS ticker, name, sector, industry,
      row_number() OVER (PARTITION BY norm ORDER BY universe_name, file_name, line_no) AS rn
    FROM uclass WHERE reason IS NULL
  ) WHERE rn = 1
),
hl AS (
  SELECT portfolio_id, {NORM.format(c="ticker")} AS ticker, weight, submitted_at FROM portfolio_holdings
  QUALIFY submitted_at = max(submitted_at) OVER (PARTITION BY portfolio_id)
),
hchk AS (
  SELECT h.portfolio_id, h.submitted_at,
    CASE WHEN p.portfolio_id IS NULL THEN 'unknown_portfolio'
      WHEN count(DISTINCT h.ticker) < count(h.ticker) THEN 'duplicate_ticker'
      WHEN abs(sum(h.weight) - 1) > 1.1e-5 THEN 'weights_not_one' END AS reason,
    sum(h.weight) AS weight_sum
  FROM hl h LEFT JOIN (SELECT DISTINCT portfolio_id FROM portfolios) p ON p.portfolio_id = h.portfolio_id
  GROUP BY h.portfolio_id, h.submitted_at, p.portfolio_id
),
hcur AS (
  SELECT portfolio_id, ticker, weight FROM hl
  WHERE portfolio_id IN (SELECT portfolio_id FROM hchk WHERE reason IS NULL)
),
pdaily AS (
  SELECT h.portfolio_id, r.date, sum(h.weight * r.daily_return) AS portfolio_return
  FROM hcur h JOIN returns r ON r.ticker = h.ticker GROUP BY h.portfolio_id, r.date
),
cal AS (SELECT DISTINCT date FROM returns),
pseries AS (
  SELECT a.portfolio_id, c.date, coalesce(d.portfolio_return, 0.0) AS portfolio_return
  FROM (SELECT DISTINCT portfolio_id FROM pdaily) a CROSS JOIN cal c
  LEFT JOIN pdaily d ON d.portfolio_id = a.portfolio_id AND d.date = c.date
),
pgrowth AS (
  SELECT portfolio_id, date, product(1 + portfolio_return) OVER (PARTITION BY portfolio_id ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM pseries
),
pdd AS (
  SELECT portfolio_id, date, g / max(g) OVER (PARTITION BY portfolio_id ORDER BY date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
  FROM pgrowth
),
ploss AS (
  SELECT portfolio_id, -portfolio_return AS v,
    row_number() OVER (PARTITION BY portfolio_id ORDER BY -portfolio_return) - 1 AS rk,
    count(*) OVER (PARTITION BY portfolio_id) AS n
  FROM pseries
),
pvar AS (
  SELECT portfolio_id, {quantile(95, 100)} AS var_95, {quantile(99, 100)} AS var_99
  FROM ploss GROUP BY portfolio_id, n
),
pcvar AS (
  SELECT l.portfolio_id, max(q.var_95) AS var_95,
    coalesce(avg(CASE WHEN l.v >= q.var_95 THEN l.v END), max(q.var_95)) AS cvar_95,
    max(q.var_99) AS var_99,
    coalesce(avg(CASE WHEN l.v >= q.var_99 THEN l.v END), max(q.var_99)) AS cvar_99
  FROM ploss l JOIN pvar q ON q.portfolio_id = l.portfolio_id GROUP BY l.portfolio_id
),
prisk AS (
  SELECT s.portfolio_id, last.date, s.volatility, c.var_95, c.cvar_95, c.var_99, c.cvar_99, s.sharpe, d.drawdown
  FROM (
    SELECT portfolio_id, stddev_samp(portfolio_return) * sqrt(252) AS volatility,
      CASE WHEN stddev_samp(portfolio_return) > 0
        THEN avg(portfolio_return) / stddev_samp(portfolio_return) * sqrt(252) END AS sharpe
    FROM pseries GROUP BY portfolio_id
  ) s
  JOIN pcvar c ON c.portfolio_id = s.portfolio_id
  JOIN (SELECT portfolio_id, min(drawdown) AS drawdown FROM pdd GROUP BY portfolio_id) d ON d.portfolio_id = s.portfolio_id
  JOIN (SELECT portfolio_id, max(date) AS date FROM pdaily GROUP BY portfolio_id) last ON last.portfolio_id = s.portfolio_id
),
overview AS (
  SELECT a.date, m.regime AS market_regime
  FROM (SELECT DISTINCT date FROM regimes) a
  JOIN (
    SELECT date, regime FROM (
      SELECT date, regime, row_number() OVER (PARTITION BY date ORDER BY n DESC, regime) AS rn
      FROM (SELECT date, regime, count(*) AS n FROM regimes WHERE regime IS NOT NULL GROUP BY date, regime)
    ) WHERE rn = 1
  ) m USING (date)
)
"""


def with_portfolios(select: str, extra: str = "") -> str:
    return with_panel(select, PORTFOLIO_CTES + ("," + extra.strip() if extra else ""))


UNIVERSE_INGEST = with_portfolios("SELECT * FROM stocks")
UNIVERSE_VIOLATIONS = with_portfolios(
    "SELECT file_name, line_no, norm AS ticker, reason FROM uclass WHERE reason IS NOT NULL"
)
HOLDINGS_CURRENT = with_portfolios("SELECT * FROM hcur")
HOLDINGS_VIOLATIONS = with_portfolios("SELECT * FROM hchk WHERE reason IS NOT NULL")
EQUAL_WEIGHT_PORTFOLIOS = with_portfolios(
    """
SELECT portfolio_id, ticker, 1.0 / count(*) OVER (PARTITION BY portfolio_id) AS weight
FROM hl WHERE portfolio_id IN (SELECT portfolio_id FROM portfolios)
  AND portfolio_id NOT IN (
    SELECT portfolio_id FROM hl GROUP BY portfolio_id
    HAVING count(DISTINCT ticker) < count(*)
  )
"""
)
PORTFOLIO_DAILY_RETURN = with_portfolios("SELECT * FROM pdaily")
PORTFOLIO_RETURN_SERIES = with_portfolios("SELECT * FROM pseries")
PORTFOLIO_DRAWDOWN_SERIES = with_portfolios("SELECT * FROM pdd")
PORTFOLIO_RISK_REFRESH = with_portfolios("SELECT * FROM prisk")
PARAMETRIC_VAR_CVAR = with_portfolios(
    """
SELECT portfolio_id,
  -avg(portfolio_return) + 1.6448536270 * stddev_samp(portfolio_return) AS var_95,
  -avg(portfolio_return) + 2.0627128075 * stddev_samp(portfolio_return) AS cvar_95,
  -avg(portfolio_return) + 2.3263478740 * stddev_samp(portfolio_return) AS var_99,
  -avg(portfolio_return) + 2.6652142203 * stddev_samp(portfolio_return) AS cvar_99
FROM pseries GROUP BY portfolio_id
"""
)
VAR_BY_MARKET_REGIME = with_portfolios(
    f"""
SELECT portfolio_id, market_regime, max(n) AS n_days, {quantile(95, 100)} AS var_95 FROM (
  SELECT s.portfolio_id, o.market_regime, -s.portfolio_return AS v,
    row_number() OVER (PARTITION BY s.portfolio_id, o.market_regime ORDER BY -s.portfolio_return) - 1 AS rk,
    count(*) OVER (PARTITION BY s.portfolio_id, o.market_regime) AS n
  FROM pseries s JOIN overview o ON o.date = s.date
) GROUP BY portfolio_id, market_regime, n
"""
)
SECTOR_EXPOSURE = with_portfolios(
    """
SELECT h.portfolio_id, s.sector, sum(h.weight) AS total_weight
FROM hcur h JOIN stocks s ON s.ticker = h.ticker GROUP BY h.portfolio_id, s.sector
"""
)
SECTOR_REGIME_EXPOSURE = with_portfolios(
    """
SELECT r.date, coalesce(s.sector, 'Unknown') AS sector, r.regime, count(*) AS ticker_count,
  avg(r.rolling_vol) AS avg_rolling_vol
FROM regimes r LEFT JOIN stocks s ON s.ticker = r.ticker
GROUP BY r.date, coalesce(s.sector, 'Unknown'), r.regime
"""
)

# Wide macro table, market volatility and rate-change events.
MACRO_CTES = """
mpts AS (
  SELECT lower(regexp_replace(series, '^\\s+|\\s+$', '', 'g')) AS series, obs_date,
    CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan' THEN NULL ELSE value END AS value, loaded_at
  FROM macro_points
),
mwin AS (
  SELECT series, obs_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series, obs_date ORDER BY loaded_at DESC, value DESC) AS rn
    FROM mpts
    WHERE series IN ('cash_rate', 'cpi', 'unemployment', 'aud_usd', 'iron_ore_price') AND value IS NOT NULL
  ) WHERE rn = 1
),
mwide AS (
  SELECT obs_date AS date,
    max(CASE WHEN series = 'cash_rate' THEN value END) AS cash_rate,
    max(CASE WHEN series = 'cpi' THEN value END) AS cpi,
    max(CASE WHEN series = 'unemployment' THEN value END) AS unemployment,
    max(CASE WHEN series = 'aud_usd' THEN value END) AS aud_usd,
    max(CASE WHEN series = 'iron_ore_price' THEN value END) AS iron_ore_price
  FROM mwin GROUP BY obs_date
),
macro AS (
  SELECT date,
    last_value(cash_rate IGNORE NULLS) OVER w AS cash_rate,
    last_value(cpi IGNORE NULLS) OVER w AS cpi,
    last_value(unemployment IGNORE NULLS) OVER w AS unemployment,
    aud_usd, iron_ore_price
  FROM mwide
  WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
mvol AS (SELECT date, avg(rolling_vol) AS market_vol FROM volatility GROUP BY date),
revents AS (
  SELECT event_date, cash_rate, change FROM (
    SELECT date AS event_date, cash_rate, cash_rate - lag(cash_rate) OVER (ORDER BY date) AS change FROM macro
  ) WHERE change IS NOT NULL AND change <> 0
)
"""


def with_macro(select: str, extra: str = "") -> str:
    return with_panel(select, MACRO_CTES + ("," + extra.strip() if extra else ""))


def event_means(events: str, series: str, value: str, keys: str = "") -> str:
    """Before/after means of ``value`` around each event, per optional key columns."""
    k = f"{keys}, " if keys else ""
    sk = ", ".join(f"s.{c.strip()}" for c in keys.split(",")) + ", " if keys else ""
    part = f"{keys}, " if keys else ""
    return f"""
SELECT {k}event_date,
  avg(CASE WHEN side = 'b' THEN {value} END) AS vol_before,
  avg(CASE WHEN side = 'a' THEN {value} END) AS vol_after
FROM (
  SELECT {sk}e.event_date, s.{value}, 'b' AS side,
    row_number() OVER (PARTITION BY {sk}e.event_date ORDER BY s.date DESC) AS rn
  FROM (SELECT DISTINCT event_date FROM {events}) e JOIN {series} s
    ON s.date >= CAST(e.event_date - INTERVAL 10 DAY AS DATE) AND s.date < e.event_date
  UNION ALL
  SELECT {sk}e.event_date, s.{value}, 'a' AS side,
    row_number() OVER (PARTITION BY {sk}e.event_date ORDER BY s.date) AS rn
  FROM (SELECT DISTINCT event_date FROM {events}) e JOIN {series} s
    ON s.date >= e.event_date AND s.date <= CAST(e.event_date + INTERVAL 10 DAY AS DATE)
) WHERE rn <= 5
GROUP BY {part}event_date
"""


MACRO_INGEST = with_macro("SELECT * FROM macro")
MACRO_ASOF_JOIN = with_macro(
    """
SELECT v.ticker, v.date, v.rolling_vol, m.date AS macro_date, m.cash_rate, m.cpi, m.unemployment, m.aud_usd,
  m.iron_ore_price
FROM volatility v ASOF LEFT JOIN macro m ON v.date >= m.date
"""
)
VOL_MACRO_JOIN = with_macro(
    """
SELECT r.date, r.ticker, r.rolling_vol, r.regime, m.cash_rate, m.cpi, m.aud_usd, m.iron_ore_price
FROM regimes r LEFT JOIN macro m ON m.date = r.date
"""
)
MACRO_VS_VOLATILITY = with_macro(
    """
SELECT v.date, v.market_vol AS avg_rolling_vol, m.cash_rate, m.cpi, m.aud_usd, m.iron_ore_price
FROM mvol v LEFT JOIN macro m ON m.date = v.date
"""
)
MACRO_VOLATILITY_CORRELATION = with_macro(
    """
SELECT series, CASE WHEN regr_sxx(level, market_vol) > 0 AND regr_syy(level, market_vol) > 0
  THEN regr_sxy(level, market_vol) / sqrt(regr_sxx(level, market_vol) * regr_syy(level, market_vol)) END AS correlation
FROM (
  SELECT v.market_vol, u.series, u.level
  FROM mvol v ASOF LEFT JOIN macro m ON v.date >= m.date,
  LATERAL (VALUES ('cash_rate', m.cash_rate), ('cpi', m.cpi), ('unemployment', m.unemployment),
                  ('aud_usd', m.aud_usd), ('iron_ore_price', m.iron_ore_price)) u(series, level)
) GROUP BY series
"""
)
RATE_EVENT_STUDY = with_macro(
    f"""
SELECT e.event_date, e.cash_rate, e.change, w.vol_before, w.vol_after, w.vol_after - w.vol_before AS vol_change
FROM revents e LEFT JOIN ({event_means("revents", "mvol", "market_vol")}) w ON w.event_date = e.event_date
"""
)
TICKER_EVENT_WINDOW = with_macro(
    f"""
SELECT ticker, event_date, vol_before, vol_after, vol_after - vol_before AS vol_change
FROM ({event_means("revents", "volatility", "rolling_vol", "ticker")})
"""
)
MARKET_EVENT_STUDY = with_macro(
    f"""
SELECT e.event_date, e.n_types, w.vol_before, w.vol_after, w.vol_after - w.vol_before AS vol_change
FROM mevents e LEFT JOIN ({event_means("mevents", "mvol", "market_vol")}) w ON w.event_date = e.event_date
""",
    """
mevents AS (
  SELECT event_date, count(DISTINCT lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g'))) AS n_types
  FROM market_events GROUP BY event_date
)
""",
)
LATEST_MACRO = with_macro(
    """
SELECT date, cash_rate, aud_usd, cash_rate - prev AS cash_rate_change FROM (
  SELECT date, cash_rate, aud_usd, lag(cash_rate) OVER (ORDER BY date) AS prev FROM macro
) ORDER BY date DESC LIMIT 1
"""
)

# Pairwise statistics over each pair's shared dates (pairwise deletion).
PAIR_CTES = """
rpair AS (
  SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS n_obs,
    CASE WHEN count(*) >= 2 AND var_samp(a.daily_return) > 0 AND var_samp(b.daily_return) > 0
      THEN corr(a.daily_return, b.daily_return) END AS correlation,
    252 * covar_samp(a.daily_return, b.daily_return) AS covariance
  FROM returns a JOIN returns b ON a.date = b.date
  GROUP BY a.ticker, b.ticker
)
"""
CORRELATION_PAIRS = with_panel(
    "SELECT ticker_a, ticker_b, n_obs, correlation FROM rpair WHERE ticker_a < ticker_b", PAIR_CTES
)
COVARIANCE_PAIRS = with_panel("SELECT ticker_a, ticker_b, covariance FROM rpair WHERE ticker_a <= ticker_b", PAIR_CTES)
MOST_CORRELATED_PEERS = with_panel(
    """
SELECT ticker, rank, peer, correlation FROM (
  SELECT ticker_a AS ticker, ticker_b AS peer, correlation,
    CAST(row_number() OVER (PARTITION BY ticker_a ORDER BY correlation DESC, ticker_b) AS INTEGER) AS rank
  FROM rpair WHERE ticker_a <> ticker_b AND correlation IS NOT NULL AND n_obs >= 60
) WHERE rank <= 5
""",
    PAIR_CTES,
)
SAMPLE_PORTFOLIO_VOLATILITY = with_portfolios(
    """
SELECT portfolio_id, variance,
  CASE WHEN variance >= 0 THEN sqrt(variance) WHEN variance IS NOT NULL THEN 0.0 END AS volatility
FROM (
  SELECT h.portfolio_id, sum(h.weight * g.weight * p.covariance) AS variance
  FROM hcur h JOIN hcur g ON g.portfolio_id = h.portfolio_id
  LEFT JOIN rpair p ON p.ticker_a = h.ticker AND p.ticker_b = g.ticker
  GROUP BY h.portfolio_id
)
""",
    PAIR_CTES,
)

# Loader audit, reference checks and coverage.
TICKER_LOAD_STATUS = """
SELECT run_id, ticker, status,
  CAST(CASE WHEN status = 'error' THEN 0 ELSE rows_received - rows_without_close END AS BIGINT) AS rows,
  CASE WHEN status = 'success' THEN min_date END AS min_date,
  CASE WHEN status = 'success' THEN max_date END AS max_date,
  substring(error, 1, 500) AS detail
FROM (
  SELECT *, CASE WHEN error IS NOT NULL THEN 'error' WHEN rows_received = 0 THEN 'empty' ELSE 'success' END AS status
  FROM fetch_attempts
)
"""
PRICE_RUN_AUDIT = """
SELECT run_id, any_value(source) AS source, min(started_at) AS run_at,
  CASE WHEN count(*) FILTER (WHERE s = 'error') = 0 THEN 'success'
       WHEN count(*) FILTER (WHERE s = 'error') = count(*) THEN 'failed' ELSE 'partial' END AS status,
  CAST(coalesce(sum(CASE WHEN s = 'success' THEN rows_received - rows_without_close END), 0) AS BIGINT) AS rows_written,
  any_value(universe_name) AS universe_name, any_value(universe_version) AS universe_version,
  CASE WHEN max(start_date) IS NOT NULL OR max(end_date) IS NOT NULL
    THEN coalesce(strftime(max(start_date), '%Y-%m-%d'), '') || '..' || coalesce(strftime(max(end_date), '%Y-%m-%d'), '')
    ELSE any_value(period) END AS period,
  CAST(count(*) AS INTEGER) AS tickers_attempted,
  CAST(count(*) FILTER (WHERE s = 'success') AS INTEGER) AS tickers_succeeded,
  CAST(count(*) FILTER (WHERE s = 'error') AS INTEGER) AS tickers_failed,
  min(CASE WHEN s = 'success' THEN min_date END) AS min_date,
  max(CASE WHEN s = 'success' THEN max_date END) AS max_date,
  CAST(round(epoch_us(max(finished_at) - min(started_at)) / 1000.0) AS BIGINT) AS duration_ms
FROM (
  SELECT *, CASE WHEN error IS NOT NULL THEN 'error' WHEN rows_received = 0 THEN 'empty' ELSE 'success' END AS s
  FROM fetch_attempts
) GROUP BY run_id
"""
ORPHAN_CHECKS = with_portfolios(
    """
SELECT 'price_ticker_unlisted' AS "check", ticker AS key FROM (SELECT DISTINCT ticker FROM stored)
WHERE ticker NOT IN (SELECT ticker FROM stocks)
UNION ALL
SELECT 'holding_ticker_unlisted', CAST(portfolio_id AS VARCHAR) || ':' || ticker FROM hcur
WHERE ticker NOT IN (SELECT ticker FROM stocks)
UNION ALL
SELECT 'holding_portfolio_missing', CAST(portfolio_id AS VARCHAR) FROM (SELECT DISTINCT portfolio_id FROM portfolio_holdings)
WHERE portfolio_id NOT IN (SELECT portfolio_id FROM portfolios)
"""
)
TABLE_COVERAGE = with_macro(
    """
SELECT 'daily_prices' AS table_name, count(*) AS row_count, max(date) AS latest_date FROM stored
UNION ALL SELECT 'returns', count(*), max(date) FROM returns
UNION ALL SELECT 'volatility', count(*), max(date) FROM volatility
UNION ALL SELECT 'macro', count(*), max(date) FROM macro
"""
)
