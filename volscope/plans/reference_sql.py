"""Reference SQL for the batch jobs, written for DuckDB over the raw tables
registered as views under their own names.

Each constant states what one job returns in plain SQL, computed the direct
way (for instance, period verdicts join every request to its bars). The test
suite runs both and compares the results; the SQL is a specification and a
test oracle, not an execution path.

Dates and times are taken in UTC. Tickers are cleaned with a regular
expression that removes surrounding ASCII white space and Unicode separators,
then upper-cased.
"""

from __future__ import annotations


def _clean(col: str) -> str:
    return rf"upper(regexp_replace({col}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'))"


def _nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


def _utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


DELIVERIES = f"""deliveries AS (
  SELECT {_clean('symbol')} AS symbol, bar_date, open, high, low, close,
         {_nan('adj_close')} AS adj_close, volume, loaded_at
  FROM daily_bars
  WHERE {_clean('symbol')} <> '' AND bar_date IS NOT NULL
)"""

_NEWEST = """row_number() OVER (PARTITION BY symbol, bar_date ORDER BY
      loaded_at DESC NULLS LAST, close DESC NULLS LAST, adj_close DESC NULLS LAST,
      open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
      volume DESC NULLS LAST)"""

CLEAN = f"""{DELIVERIES},
clean AS (
  SELECT symbol, bar_date, open, high, low, close, adj_close, volume, loaded_at
  FROM (SELECT *, {_NEWEST} AS rn FROM deliveries) WHERE rn = 1
)"""

RETURNS = f"""{CLEAN},
lagged AS (
  SELECT symbol, bar_date,
         CAST(row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS INTEGER) AS row_num,
         adj_close,
         lag(adj_close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close
  FROM clean
),
rets AS (
  SELECT symbol, bar_date, row_num, adj_close, prev_close,
         CASE WHEN prev_close <> 0 THEN (adj_close - prev_close) / prev_close END AS daily_return
  FROM lagged
)"""

PROFILE = f"""{RETURNS},
profile AS (
  SELECT symbol, count(daily_return) AS n_returns, avg(daily_return) AS mean_return,
         var_samp(daily_return) AS var_return, stddev_samp(daily_return) AS stddev_return
  FROM rets GROUP BY symbol
)"""

BANDS = f"""{PROFILE},
steps AS (
  SELECT * FROM (VALUES (1, 68.3, 68.3), (2, 95.5, 95.4), (3, 99.3, 99.7))
  AS t(k, ref_label, sigma_label)
),
ref_bands AS (
  SELECT p.symbol, s.k, s.ref_label AS label_pct,
         p.stddev_return - s.k * p.mean_return AS band_from,
         p.stddev_return + s.k * p.mean_return AS band_to
  FROM profile p, steps s
  WHERE p.mean_return IS NOT NULL AND p.stddev_return IS NOT NULL
),
sig_bands AS (
  SELECT p.symbol, s.k, s.sigma_label AS label_pct,
         p.mean_return - s.k * p.stddev_return AS band_from,
         p.mean_return + s.k * p.stddev_return AS band_to
  FROM profile p, steps s
  WHERE p.mean_return IS NOT NULL AND p.stddev_return IS NOT NULL
)"""

REQUESTS = f"""req AS (
  SELECT request_id, user_id, requested_at, start_date, end_date,
         {_clean('first_symbol')} AS symbol_a, {_clean('second_symbol')} AS symbol_b,
         coalesce(start_date, DATE '2001-01-01') AS start_eff,
         coalesce(end_date, {_utc_date('requested_at')}) AS end_eff
  FROM compare_requests
)"""

_OUTCOME = """CASE WHEN {a} IS NULL OR {b} IS NULL THEN 'undefined'
            WHEN {a} < {b} THEN 'first' WHEN {a} > {b} THEN 'second' ELSE 'tie' END"""


def _verdict(a: str, b: str) -> str:
    o = _OUTCOME.format(a=a, b=b)
    return (
        f"{o} AS outcome,\n"
        f"       CASE WHEN {a} < {b} THEN symbol_a WHEN {a} > {b} THEN symbol_b END AS preferred"
    )


PERIOD = f"""{CLEAN},
{REQUESTS},
periods AS (
  SELECT DISTINCT symbol, start_eff, end_eff FROM (
    SELECT symbol_a AS symbol, start_eff, end_eff FROM req
    UNION ALL SELECT symbol_b, start_eff, end_eff FROM req)
),
pbars AS (
  SELECT p.symbol, p.start_eff, p.end_eff, c.bar_date, c.adj_close
  FROM periods p JOIN clean c
    ON c.symbol = p.symbol AND c.bar_date >= p.start_eff AND c.bar_date < p.end_eff
),
plag AS (
  SELECT symbol, start_eff, end_eff, bar_date, adj_close,
         lag(adj_close) OVER (PARTITION BY symbol, start_eff, end_eff ORDER BY bar_date) AS prev
  FROM pbars
),
pret AS (
  SELECT symbol, start_eff, end_eff, bar_date,
         CASE WHEN prev <> 0 THEN (adj_close - prev) / prev END AS r
  FROM plag
),
pstat AS (
  SELECT symbol, start_eff, end_eff, count(r) AS n_returns,
         avg(r) AS mean_return, stddev_samp(r) AS stddev_return
  FROM pret GROUP BY symbol, start_eff, end_eff
),
pprof AS (
  SELECT q.request_id, 1 AS side, q.symbol_a AS symbol, s.n_returns, s.mean_return, s.stddev_return
  FROM req q JOIN pstat s ON s.symbol = q.symbol_a AND s.start_eff = q.start_eff AND s.end_eff = q.end_eff
  UNION ALL
  SELECT q.request_id, 2 AS side, q.symbol_b, s.n_returns, s.mean_return, s.stddev_return
  FROM req q JOIN pstat s ON s.symbol = q.symbol_b AND s.start_eff = q.start_eff AND s.end_eff = q.end_eff
),
pv AS (
  SELECT q.request_id, q.symbol_a, q.symbol_b,
         a.stddev_return AS stddev_a, b.stddev_return AS stddev_b,
         a.mean_return AS mean_a, b.mean_return AS mean_b
  FROM req q
  LEFT JOIN pprof a ON a.request_id = q.request_id AND a.side = 1
  LEFT JOIN pprof b ON b.request_id = q.request_id AND b.side = 2
)"""


INGEST_DAILY_BARS = f"""WITH {CLEAN}
SELECT * FROM clean"""

QUARANTINE_BAD_BARS = f"""WITH raw AS (
  SELECT *, {_clean('symbol')} AS norm FROM daily_bars
)
SELECT 'missing_price' AS reason, norm AS symbol, symbol AS raw_symbol, bar_date, loaded_at, adj_close
FROM raw WHERE adj_close IS NULL OR isnan(adj_close)
UNION ALL
SELECT 'nonpositive_price', norm, symbol, bar_date, loaded_at, adj_close
FROM raw WHERE NOT isnan(adj_close) AND adj_close <= 0
UNION ALL
SELECT 'inverted_range', norm, symbol, bar_date, loaded_at, adj_close
FROM raw WHERE high IS NOT NULL AND low IS NOT NULL AND high < low
UNION ALL
SELECT 'blank_symbol', norm, symbol, bar_date, loaded_at, adj_close
FROM raw WHERE norm = ''"""

POINT_IN_TIME_BARS = f"""WITH {DELIVERIES.replace("bar_date IS NOT NULL", "bar_date IS NOT NULL AND loaded_at <= TIMESTAMPTZ '2015-06-30 00:00:00+00'")},
clean AS (
  SELECT symbol, bar_date, open, high, low, close, adj_close, volume, loaded_at
  FROM (SELECT *, {_NEWEST} AS rn FROM deliveries) WHERE rn = 1
)
SELECT * FROM clean"""

SYMBOL_HISTORY = f"""WITH {CLEAN}
SELECT * FROM clean WHERE symbol IN ('QAAAA', 'QAAAB', 'NOPE')"""

BARS_IN_DATE_RANGE = f"""WITH {CLEAN}
SELECT * FROM clean
WHERE bar_date >= DATE '2001-01-01' AND bar_date < {_utc_date('now()')}"""

DAILY_RETURNS = f"""WITH {RETURNS}
SELECT * FROM rets"""

RISK_PROFILE = f"""WITH {PROFILE}
SELECT * FROM profile"""

YEARLY_RISK_PROFILE = f"""WITH {RETURNS}
SELECT symbol, CAST(year(bar_date) AS INTEGER) AS year, count(daily_return) AS n_returns,
       avg(daily_return) AS mean_return, var_samp(daily_return) AS var_return,
       stddev_samp(daily_return) AS stddev_return
FROM rets GROUP BY symbol, year(bar_date)"""

MONTHLY_RISK_PROFILE = f"""WITH {RETURNS}
SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS month_start,
       count(daily_return) AS n_returns, avg(daily_return) AS mean_return,
       var_samp(daily_return) AS var_return, stddev_samp(daily_return) AS stddev_return
FROM rets GROUP BY symbol, date_trunc('month', bar_date)"""

ROLLING_VOLATILITY_21D = f"""WITH {RETURNS}
SELECT symbol, bar_date,
       CAST(count(daily_return) OVER w AS INTEGER) AS n_window,
       CASE WHEN count(daily_return) OVER w >= 2 THEN stddev_samp(daily_return) OVER w END
         AS rolling_stddev
FROM rets
WINDOW w AS (PARTITION BY symbol ORDER BY row_num ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)"""

RETURN_HISTOGRAM = f"""WITH {RETURNS}
SELECT symbol, CAST(floor(daily_return / 0.005) AS BIGINT) AS bucket,
       CAST(floor(daily_return / 0.005) AS BIGINT) * 0.005 AS lower_edge,
       count(*) AS n
FROM rets WHERE daily_return IS NOT NULL
GROUP BY symbol, CAST(floor(daily_return / 0.005) AS BIGINT)"""

PERIOD_TOTAL_RETURN = f"""WITH {CLEAN}
SELECT symbol, min(bar_date) AS first_date, max(bar_date) AS last_date,
       arg_max(adj_close, bar_date) / arg_min(adj_close, bar_date) - 1 AS total_return
FROM clean WHERE adj_close IS NOT NULL AND adj_close > 0
GROUP BY symbol"""

RETURN_BANDS = f"""WITH {BANDS}
SELECT * FROM ref_bands"""

SIGMA_BANDS = f"""WITH {BANDS}
SELECT * FROM sig_bands"""

BAND_COVERAGE = f"""WITH {BANDS},
both_kinds AS (
  SELECT *, 'reference' AS kind FROM ref_bands
  UNION ALL SELECT *, 'sigma' AS kind FROM sig_bands
)
SELECT b.symbol, b.kind, b.k, b.label_pct, count(r.daily_return) AS n_returns,
       count(CASE WHEN r.daily_return >= least(b.band_from, b.band_to)
                   AND r.daily_return <= greatest(b.band_from, b.band_to) THEN 1 END)
         / count(r.daily_return) AS share_inside
FROM both_kinds b JOIN rets r ON r.symbol = b.symbol AND r.daily_return IS NOT NULL
GROUP BY b.symbol, b.kind, b.k, b.label_pct"""

PROFILE_ROUNDED_TEXT = f"""WITH {PROFILE}
SELECT symbol,
       CASE WHEN mean_return IS NOT NULL THEN printf('%.4f', round(mean_return, 4)) END AS mean_text,
       CASE WHEN stddev_return IS NOT NULL THEN printf('%.4f', round(stddev_return, 4)) END AS stddev_text
FROM profile"""

BAND_TRUNCATED_TEXT = f"""WITH {BANDS}
SELECT symbol, k, substr(printf('%.12f', band_from), 1, 5) AS from_text,
       substr(printf('%.12f', band_to), 1, 5) AS to_text
FROM ref_bands"""

UNIVERSE_LEAST_VOLATILE = f"""WITH {PROFILE}
SELECT symbol, n_returns, mean_return, stddev_return FROM profile
WHERE stddev_return = (SELECT min(stddev_return) FROM profile)"""

VOLATILITY_RANKING = f"""WITH {PROFILE},
d AS (SELECT * FROM profile WHERE stddev_return IS NOT NULL)
SELECT symbol, stddev_return,
       rank() OVER (ORDER BY stddev_return) AS vol_rank,
       CASE WHEN count(*) OVER () = 1 THEN 0.0
            ELSE (rank() OVER (ORDER BY stddev_return) - 1) / (count(*) OVER () - 1) END AS pct_rank
FROM d"""

TOP_VOLATILE_SYMBOLS = f"""WITH {PROFILE},
d AS (SELECT symbol, stddev_return, rank() OVER (ORDER BY stddev_return DESC) AS desc_rank
      FROM profile WHERE stddev_return IS NOT NULL)
SELECT symbol, stddev_return, desc_rank FROM d WHERE desc_rank <= 20"""

COMPARE_PAIRS = f"""WITH {PROFILE},
{REQUESTS},
v AS (
  SELECT q.request_id, q.symbol_a, q.symbol_b, a.stddev_return AS stddev_a,
         b.stddev_return AS stddev_b
  FROM req q LEFT JOIN profile a ON a.symbol = q.symbol_a
             LEFT JOIN profile b ON b.symbol = q.symbol_b
)
SELECT request_id, symbol_a, symbol_b, stddev_a, stddev_b,
       {_verdict('stddev_a', 'stddev_b')}
FROM v"""

PICK_PREFERRED = f"""WITH {PROFILE},
{REQUESTS},
v AS (
  SELECT q.request_id, q.symbol_a, q.symbol_b, a.stddev_return AS stddev_a,
         b.stddev_return AS stddev_b
  FROM req q LEFT JOIN profile a ON a.symbol = q.symbol_a
             LEFT JOIN profile b ON b.symbol = q.symbol_b
)
SELECT request_id, symbol_a, symbol_b, stddev_a, stddev_b,
       CASE WHEN stddev_a IS NULL OR stddev_b IS NULL THEN 'undefined'
            WHEN stddev_a < stddev_b THEN 'first' ELSE 'second' END AS outcome,
       CASE WHEN stddev_a IS NULL OR stddev_b IS NULL THEN NULL
            WHEN stddev_a < stddev_b THEN symbol_a ELSE symbol_b END AS preferred
FROM v"""

PREFERRED_BANDS = f"""WITH {BANDS},
{REQUESTS},
v AS (
  SELECT q.request_id, q.symbol_a, q.symbol_b,
         {_OUTCOME.format(a='a.stddev_return', b='b.stddev_return')} AS outcome
  FROM req q LEFT JOIN profile a ON a.symbol = q.symbol_a
             LEFT JOIN profile b ON b.symbol = q.symbol_b
),
chosen AS (
  SELECT request_id, 1 AS side, symbol_a AS symbol FROM v WHERE outcome IN ('first', 'tie')
  UNION ALL
  SELECT request_id, 2 AS side, symbol_b AS symbol FROM v WHERE outcome IN ('second', 'tie')
)
SELECT c.request_id, c.side, c.symbol, b.k, b.label_pct, b.band_from, b.band_to
FROM chosen c JOIN ref_bands b ON b.symbol = c.symbol"""

COMPARE_PAIR_VOLATILITY = f"""WITH {PERIOD}
SELECT request_id, symbol_a, symbol_b, stddev_a, stddev_b,
       {_verdict('stddev_a', 'stddev_b')}
FROM pv"""

ONE_DAY_VERDICTS = f"""WITH {PERIOD},
lost AS (
  SELECT request_id, start_eff, end_eff,
         CASE WHEN stddev_a < stddev_b THEN symbol_a ELSE symbol_b END AS preferred,
         CASE WHEN stddev_a < stddev_b THEN symbol_b ELSE symbol_a END AS loser,
         least(stddev_a, stddev_b) AS stddev_preferred, greatest(stddev_a, stddev_b) AS stddev_loser,
         CASE WHEN stddev_a < stddev_b THEN mean_b ELSE mean_a END AS m
  FROM pv JOIN (SELECT request_id, start_eff, end_eff FROM req) USING (request_id) WHERE stddev_a <> stddev_b
),
far AS (
  SELECT l.*, p.bar_date, p.r AS daily_return
  FROM lost l JOIN pret p ON p.symbol = l.loser AND p.start_eff = l.start_eff AND p.end_eff = l.end_eff
  WHERE p.r IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(p.r - l.m) DESC, p.bar_date) = 1
),
rest AS (
  SELECT f.request_id, stddev_samp(p.r) AS stddev_without
  FROM far f JOIN pret p ON p.symbol = f.loser AND p.start_eff = f.start_eff AND p.end_eff = f.end_eff
  WHERE p.bar_date <> f.bar_date GROUP BY f.request_id
)
SELECT request_id, preferred, loser, bar_date, daily_return, stddev_preferred, stddev_loser, stddev_without
FROM far JOIN rest USING (request_id) WHERE stddev_without < stddev_preferred"""

PAIR_DASHBOARD_HEADLINE = f"""WITH {PERIOD}
SELECT request_id,
       CASE WHEN stddev_a IS NULL OR stddev_b IS NULL THEN NULL
            WHEN stddev_a < stddev_b THEN symbol_a ELSE symbol_b END AS preferred,
       CASE WHEN stddev_a IS NULL OR stddev_b IS NULL
              THEN 'Not enough data to compare ' || coalesce(symbol_a, '') || ' and ' || coalesce(symbol_b, '')
            WHEN stddev_a < stddev_b
              THEN 'Prefer ' || symbol_a || ' (' || substr(printf('%.12f', stddev_a), 1, 5) || ') over '
                   || symbol_b || ' (' || substr(printf('%.12f', stddev_b), 1, 5) || ')'
            ELSE 'Prefer ' || symbol_b || ' (' || substr(printf('%.12f', stddev_b), 1, 5) || ') over '
                   || symbol_a || ' (' || substr(printf('%.12f', stddev_a), 1, 5) || ')'
       END AS headline
FROM pv"""

PAIR_CHART_POINTS = f"""WITH {PERIOD},
steps AS (SELECT * FROM (VALUES (1, 68.3), (2, 95.5), (3, 99.3)) AS t(k, label)),
sb AS (
  SELECT p.request_id, p.side, p.symbol, s.k, s.label,
         p.stddev_return - s.k * p.mean_return AS band_from,
         p.stddev_return + s.k * p.mean_return AS band_to
  FROM pprof p, steps s
  WHERE p.mean_return IS NOT NULL AND p.stddev_return IS NOT NULL
),
pts AS (
  SELECT *, 0 AS y, band_from AS x FROM sb
  UNION ALL SELECT *, 1 AS y, band_to AS x FROM sb
)
SELECT request_id, CAST(3 * (side - 1) + k AS INTEGER) AS chart_no, y, x, symbol, k,
       'Chart-' || CAST(3 * (side - 1) + k AS VARCHAR) AS title,
       symbol || ' ' || printf('%.1f', label) || '% band: '
         || substr(printf('%.12f', band_from), 1, 5) || ' to '
         || substr(printf('%.12f', band_to), 1, 5) AS caption
FROM pts"""

REQUEST_VALIDATION = f"""WITH {REQUESTS},
known AS (SELECT DISTINCT symbol FROM instruments),
flagged AS (
  SELECT q.*,
         (SELECT count(*) FROM known k WHERE k.symbol = q.symbol_a) > 0 AS known_a,
         (SELECT count(*) FROM known k WHERE k.symbol = q.symbol_b) > 0 AS known_b
  FROM req q
)
SELECT f.request_id, f.symbol_a, f.symbol_b, f.start_eff, f.end_eff,
       CASE WHEN f.symbol_a IS NULL OR f.symbol_b IS NULL OR f.symbol_a = '' OR f.symbol_b = ''
              THEN 'missing_symbol'
            WHEN NOT f.known_a OR NOT f.known_b THEN 'unknown_symbol'
            WHEN f.symbol_a = f.symbol_b THEN 'same_symbol'
            WHEN f.end_eff <= f.start_eff THEN 'empty_period'
            ELSE 'ok' END AS status,
       EXISTS (
         SELECT 1 FROM flagged g
         WHERE g.user_id = f.user_id
           AND g.symbol_a IS NOT DISTINCT FROM f.symbol_a
           AND g.symbol_b IS NOT DISTINCT FROM f.symbol_b
           AND g.start_date IS NOT DISTINCT FROM f.start_date
           AND g.end_date IS NOT DISTINCT FROM f.end_date
           AND (g.requested_at < f.requested_at
                OR (g.requested_at = f.requested_at AND g.request_id < f.request_id))
           AND f.requested_at - g.requested_at <= INTERVAL 60 SECOND
       ) AS is_repeat
FROM flagged f"""

PAIR_VERDICT_AS_REQUESTED = f"""WITH {DELIVERIES},
{REQUESTS},
sides AS (
  SELECT DISTINCT request_id, requested_at, symbol, start_eff, end_eff FROM (
    SELECT request_id, requested_at, symbol_a AS symbol, start_eff, end_eff FROM req
    UNION ALL
    SELECT request_id, requested_at, symbol_b AS symbol, start_eff, end_eff FROM req)
),
known_then AS (
  SELECT s.request_id, d.*,
         row_number() OVER (PARTITION BY s.request_id, d.symbol, d.bar_date ORDER BY
           d.loaded_at DESC, d.close DESC NULLS LAST, d.adj_close DESC NULLS LAST) AS rn
  FROM sides s JOIN deliveries d
    ON d.symbol = s.symbol AND d.loaded_at <= s.requested_at
   AND d.bar_date >= s.start_eff AND d.bar_date < s.end_eff
),
pl AS (
  SELECT request_id, symbol, adj_close,
         lag(adj_close) OVER (PARTITION BY request_id, symbol ORDER BY bar_date) AS prev
  FROM known_then WHERE rn = 1
),
sd AS (
  SELECT request_id, symbol,
         stddev_samp(CASE WHEN prev <> 0 THEN (adj_close - prev) / prev END) AS s
  FROM pl GROUP BY request_id, symbol
),
v AS (
  SELECT q.request_id, q.symbol_a, q.symbol_b, a.s AS stddev_a, b.s AS stddev_b
  FROM req q LEFT JOIN sd a ON a.request_id = q.request_id AND a.symbol = q.symbol_a
             LEFT JOIN sd b ON b.request_id = q.request_id AND b.symbol = q.symbol_b
)
SELECT request_id, symbol_a, symbol_b, stddev_a, stddev_b,
       {_verdict('stddev_a', 'stddev_b')}
FROM v"""

ALIGNED_PAIR_VOLATILITY = f"""WITH {CLEAN},
{REQUESTS},
common AS (
  SELECT q.request_id, a.bar_date, a.adj_close AS pa, b.adj_close AS pb
  FROM req q
  JOIN clean a ON a.symbol = q.symbol_a AND a.bar_date >= q.start_eff AND a.bar_date < q.end_eff
  JOIN clean b ON b.symbol = q.symbol_b AND b.bar_date = a.bar_date
),
l AS (
  SELECT request_id, pa, pb,
         lag(pa) OVER (PARTITION BY request_id ORDER BY bar_date) AS la,
         lag(pb) OVER (PARTITION BY request_id ORDER BY bar_date) AS lb
  FROM common
),
st AS (
  SELECT request_id, count(*) AS n_common,
         stddev_samp(CASE WHEN la <> 0 THEN (pa - la) / la END) AS stddev_a,
         stddev_samp(CASE WHEN lb <> 0 THEN (pb - lb) / lb END) AS stddev_b
  FROM l GROUP BY request_id
)
SELECT q.request_id, coalesce(st.n_common, 0) AS n_common, st.stddev_a, st.stddev_b,
       {_OUTCOME.format(a='st.stddev_a', b='st.stddev_b')} AS outcome
FROM req q LEFT JOIN st ON st.request_id = q.request_id"""

MEMBERS = f"""members AS (
  SELECT DISTINCT list_id, {_clean('symbol')} AS symbol FROM watchlist_entries
  WHERE {_clean('symbol')} <> ''
)"""

WATCHLIST_LEAST_VOLATILE = f"""WITH {PROFILE},
{MEMBERS},
m AS (SELECT m.list_id, p.* FROM members m JOIN profile p ON p.symbol = m.symbol
      WHERE p.stddev_return IS NOT NULL),
low AS (SELECT list_id, min(stddev_return) AS lo FROM m GROUP BY list_id)
SELECT m.list_id, m.symbol, m.n_returns, m.mean_return, m.stddev_return
FROM m JOIN low ON low.list_id = m.list_id AND m.stddev_return = low.lo"""

EFFICIENT_SYMBOLS = f"""WITH {PROFILE},
p AS (SELECT symbol, mean_return, stddev_return FROM profile WHERE mean_return IS NOT NULL AND stddev_return IS NOT NULL)
SELECT * FROM p WHERE NOT EXISTS (
  SELECT 1 FROM p q WHERE q.mean_return >= p.mean_return AND q.stddev_return <= p.stddev_return
    AND (q.mean_return > p.mean_return OR q.stddev_return < p.stddev_return))"""

MAX_DRAWDOWN = f"""WITH {CLEAN},
u AS (SELECT symbol, bar_date, adj_close AS px FROM clean WHERE adj_close > 0),
highs AS (
  SELECT *, max(px) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM u
),
worst AS (
  SELECT symbol, bar_date AS trough_date, high, 1 - px / high AS fall,
         row_number() OVER (PARTITION BY symbol ORDER BY 1 - px / high DESC, bar_date) AS rn
  FROM highs WHERE px < high
),
w AS (
  SELECT *, (SELECT min(u.bar_date) FROM u WHERE u.symbol = worst.symbol AND u.px = worst.high) AS peak_date
  FROM worst WHERE rn = 1
)
SELECT s.symbol, coalesce(w.fall, 0) AS max_drawdown, w.peak_date, w.trough_date,
       (SELECT min(u.bar_date) FROM u WHERE u.symbol = s.symbol AND u.bar_date > w.trough_date AND u.px >= w.high) AS recovered_on
FROM (SELECT DISTINCT symbol FROM u) s LEFT JOIN w ON w.symbol = s.symbol"""

VOLATILITY_REGIME_TRANSITIONS = f"""WITH {RETURNS},
q AS (
  SELECT symbol, CAST(date_trunc('quarter', bar_date) AS DATE) AS start, stddev_samp(daily_return) AS sd
  FROM rets GROUP BY ALL HAVING sd IS NOT NULL
),
ranked AS (SELECT *, rank() OVER (ORDER BY sd) - 1 AS b, count(*) OVER () AS n FROM q),
reg AS (SELECT symbol, start, CASE WHEN 3 * b < n THEN 'low' WHEN 3 * b < 2 * n THEN 'medium' ELSE 'high' END AS regime FROM ranked),
steps AS (
  SELECT a.symbol, a.regime AS from_regime, z.regime AS to_regime, count(*) AS n_transitions
  FROM reg a JOIN reg z ON z.symbol = a.symbol AND z.start = a.start + INTERVAL 3 MONTH GROUP BY ALL
)
SELECT *, n_transitions / sum(n_transitions) OVER (PARTITION BY symbol, from_regime) AS share FROM steps"""

PREFERENCE_BACKTEST = f"""WITH {RETURNS},
{REQUESTS},
y AS (SELECT symbol, year(bar_date) AS year, stddev_samp(daily_return) AS sd FROM rets GROUP BY ALL),
pairs AS (
  SELECT DISTINCT least(symbol_a, symbol_b) AS a, greatest(symbol_a, symbol_b) AS b FROM req
  WHERE symbol_a <> '' AND symbol_b <> '' AND symbol_a <> symbol_b
),
met AS (
  SELECT a1.year, (a1.sd < b1.sd) = (a2.sd < b2.sd) AND a2.sd <> b2.sd AS kept
  FROM pairs JOIN y a1 ON a1.symbol = a JOIN y b1 ON b1.symbol = b AND b1.year = a1.year
  JOIN y a2 ON a2.symbol = a AND a2.year = a1.year + 1 JOIN y b2 ON b2.symbol = b AND b2.year = a1.year + 1
  WHERE a1.sd <> b1.sd AND a2.sd IS NOT NULL AND b2.sd IS NOT NULL
)
SELECT CAST(year AS INTEGER) AS year, count(*) AS n_pairs, count(*) FILTER (kept) AS n_kept, count(*) FILTER (kept) / count(*) AS hit_rate
FROM met GROUP BY year"""

WATCHLIST_BASKET_VOLATILITY = f"""WITH {PROFILE},
{MEMBERS},
days AS (
  SELECT m.list_id, r.bar_date, avg(r.daily_return) AS r FROM members m JOIN rets r ON r.symbol = m.symbol
  WHERE r.daily_return IS NOT NULL GROUP BY ALL
),
basket AS (SELECT list_id, count(*) AS n_days, avg(r) AS mean_return, stddev_samp(r) AS stddev_return FROM days GROUP BY list_id),
each AS (
  SELECT m.list_id, count(*) AS n_members, min(p.stddev_return) AS lowest_stddev
  FROM members m JOIN profile p ON p.symbol = m.symbol WHERE p.n_returns > 0 GROUP BY m.list_id
)
SELECT l.list_id, coalesce(n_members, 0) AS n_members, coalesce(n_days, 0) AS n_days, mean_return, stddev_return, lowest_stddev
FROM (SELECT DISTINCT list_id FROM watchlist_entries) l
LEFT JOIN basket USING (list_id) LEFT JOIN each USING (list_id)"""

MARKET_BETA = f"""WITH {RETURNS},
r AS (SELECT symbol, bar_date, daily_return AS r FROM rets WHERE daily_return > -1),
market AS (SELECT bar_date, avg(r) AS m FROM r GROUP BY bar_date),
s AS (
  SELECT symbol, count(*) AS n_returns, covar_samp(r, m) AS both_, max(m) > min(m) AS moves, max(r) > min(r) AS own_moves,
         var_samp(m) AS vm, var_samp(r) AS vr
  FROM r JOIN market USING (bar_date) GROUP BY symbol
)
SELECT symbol, n_returns, CASE WHEN moves THEN both_ / vm END AS beta,
       CASE WHEN moves AND own_moves THEN both_ * both_ / vm / vr END AS market_share
FROM s"""

CALM_STOCK_BACKTEST = f"""WITH {RETURNS},
months AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS month_start, arg_max(adj_close, bar_date) AS px
  FROM rets WHERE adj_close > 0 GROUP BY ALL
),
gains AS (
  SELECT a.symbol, a.month_start, a.px / b.px - 1 AS gain
  FROM months a JOIN months b ON b.symbol = a.symbol AND b.month_start = a.month_start - INTERVAL 1 MONTH
),
past AS (
  SELECT g.symbol, g.month_start, g.gain, stddev_samp(r.daily_return) AS past
  FROM gains g JOIN rets r ON r.symbol = g.symbol AND r.bar_date < g.month_start
  WHERE r.daily_return > -1 GROUP BY ALL
),
placed AS (
  SELECT *, rank() OVER (PARTITION BY month_start ORDER BY past) - 1 AS b, count(*) OVER (PARTITION BY month_start) AS n
  FROM past WHERE past IS NOT NULL
),
found AS (
  SELECT month_start, CAST(1 + 5 * b // n AS INTEGER) AS risk_group, count(*) AS n_symbols, avg(gain) AS mean_return
  FROM placed GROUP BY ALL
)
SELECT *, exp(sum(ln(1 + mean_return)) OVER (PARTITION BY risk_group ORDER BY month_start)) AS growth FROM found"""

CLEAN_WATCHLISTS = f"""WITH e AS (
  SELECT list_id, {_clean('symbol')} AS symbol, owner_id,
         regexp_replace(list_name, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS list_name,
         added_at
  FROM watchlist_entries
),
known AS (SELECT DISTINCT symbol FROM instruments)
SELECT e.list_id, e.symbol, arg_min(e.owner_id, e.added_at) AS owner_id,
       arg_min(e.list_name, e.added_at) AS list_name, min(e.added_at) AS first_added_at,
       count(*) AS n_entries, bool_or(k.symbol IS NOT NULL) AS known
FROM e LEFT JOIN known k ON k.symbol = e.symbol
GROUP BY e.list_id, e.symbol"""

WATCHLIST_RISK_SUMMARY = f"""WITH {PROFILE},
{MEMBERS},
known AS (SELECT DISTINCT symbol FROM instruments)
SELECT m.list_id, count(*) AS n_members, count(k.symbol) AS n_known,
       count(p.stddev_return) AS n_defined, avg(p.stddev_return) AS avg_stddev,
       min(p.stddev_return) AS min_stddev, max(p.stddev_return) AS max_stddev
FROM members m LEFT JOIN known k ON k.symbol = m.symbol
               LEFT JOIN profile p ON p.symbol = m.symbol
GROUP BY m.list_id"""

SYMBOL_DEMAND = f"""WITH {REQUESTS},
rs AS (
  SELECT DISTINCT request_id, user_id, symbol FROM (
    SELECT request_id, user_id, symbol_a AS symbol FROM req
    UNION ALL SELECT request_id, user_id, symbol_b FROM req)
  WHERE symbol IS NOT NULL AND symbol <> ''
),
ls AS (
  SELECT list_id, owner_id, {_clean('symbol')} AS symbol FROM watchlist_entries
  WHERE {_clean('symbol')} <> ''
),
ev AS (
  SELECT symbol, request_id AS req, NULL::BIGINT AS lst, user_id AS usr FROM rs
  UNION ALL SELECT symbol, NULL::BIGINT, list_id, owner_id FROM ls
),
known AS (SELECT DISTINCT symbol FROM instruments)
SELECT ev.symbol, count(DISTINCT req) AS n_requests, count(DISTINCT lst) AS n_lists,
       count(DISTINCT usr) AS n_users, bool_or(k.symbol IS NOT NULL) AS known
FROM ev LEFT JOIN known k ON k.symbol = ev.symbol
GROUP BY ev.symbol"""

UNRESOLVED_SYMBOLS = f"""WITH s AS (
  SELECT 'daily_bars' AS source, {_clean('symbol')} AS symbol FROM daily_bars
  UNION ALL SELECT 'trade_ticks', {_clean('symbol')} FROM trade_ticks
  UNION ALL SELECT 'compare_requests', {_clean('first_symbol')} FROM compare_requests
  UNION ALL SELECT 'compare_requests', {_clean('second_symbol')} FROM compare_requests
  UNION ALL SELECT 'watchlist_entries', {_clean('symbol')} FROM watchlist_entries
)
SELECT source, symbol, count(*) AS n_rows FROM s
WHERE symbol IS NOT NULL AND symbol <> ''
  AND symbol NOT IN (SELECT symbol FROM instruments)
GROUP BY source, symbol"""

SECTOR_LEAST_VOLATILE = f"""WITH {PROFILE},
j AS (SELECT i.sector, p.symbol, p.stddev_return, p.mean_return
      FROM profile p JOIN instruments i ON i.symbol = p.symbol
      WHERE i.sector IS NOT NULL AND p.stddev_return IS NOT NULL)
SELECT * FROM j
WHERE stddev_return = (SELECT min(stddev_return) FROM j j2 WHERE j2.sector = j.sector)"""

SECTOR_VOLATILITY_SUMMARY = f"""WITH {PROFILE}
SELECT i.sector, count(*) AS n_symbols, count(p.stddev_return) AS n_defined,
       avg(p.stddev_return) AS avg_stddev, min(p.stddev_return) AS min_stddev,
       max(p.stddev_return) AS max_stddev
FROM instruments i LEFT JOIN profile p ON p.symbol = i.symbol
GROUP BY i.sector"""

BAR_QUALITY_SUMMARY = f"""WITH raw AS (
  SELECT *, {_clean('symbol')} AS norm FROM daily_bars
),
whole AS (
  SELECT norm, bar_date, count(*) AS cnt FROM raw
  GROUP BY symbol, bar_date, open, high, low, close, adj_close, volume, loaded_at, norm
)
SELECT r.norm AS symbol, count(*) AS n_rows, count(DISTINCT r.bar_date) AS n_bars,
       count(*) - (SELECT count(*) FROM whole w WHERE w.norm = r.norm) AS n_repeated,
       (SELECT count(*) FROM whole w WHERE w.norm = r.norm) - count(DISTINCT r.bar_date)
         AS n_superseded,
       count(CASE WHEN r.adj_close IS NULL OR isnan(r.adj_close) THEN 1 END) AS n_missing_price,
       count(CASE WHEN r.high < r.low THEN 1 END) AS n_inverted,
       count(CASE WHEN {_utc_date('r.loaded_at')} - r.bar_date > 1 THEN 1 END) AS n_late
FROM raw r WHERE r.norm <> ''
GROUP BY r.norm"""

RESTATED_BARS = f"""WITH {DELIVERIES},
firsts AS (
  SELECT symbol, bar_date, adj_close,
         row_number() OVER (PARTITION BY symbol, bar_date ORDER BY loaded_at ASC,
                            close DESC, adj_close DESC) AS rf,
         row_number() OVER (PARTITION BY symbol, bar_date ORDER BY loaded_at DESC,
                            close DESC, adj_close DESC) AS rl
  FROM deliveries WHERE adj_close IS NOT NULL
),
g AS (
  SELECT symbol, bar_date, count(DISTINCT loaded_at) AS n_versions,
         count(DISTINCT adj_close) AS n_values
  FROM deliveries GROUP BY symbol, bar_date
)
SELECT g.symbol, g.bar_date, f.adj_close AS first_adj_close, l.adj_close AS last_adj_close,
       g.n_versions,
       CASE WHEN f.adj_close <> 0 THEN l.adj_close / f.adj_close - 1 END AS change
FROM g
JOIN firsts f ON f.symbol = g.symbol AND f.bar_date = g.bar_date AND f.rf = 1
JOIN firsts l ON l.symbol = g.symbol AND l.bar_date = g.bar_date AND l.rl = 1
WHERE g.n_values >= 2"""

OHLC_VIOLATIONS = f"""WITH {CLEAN}
SELECT symbol, bar_date, 'high_below_low' AS violation FROM clean WHERE high < low
UNION ALL SELECT symbol, bar_date, 'open_outside_range' FROM clean WHERE open < low OR open > high
UNION ALL SELECT symbol, bar_date, 'close_outside_range' FROM clean WHERE close < low OR close > high
UNION ALL SELECT symbol, bar_date, 'nonpositive_close' FROM clean WHERE close <= 0
UNION ALL SELECT symbol, bar_date, 'nonpositive_adj_close' FROM clean WHERE adj_close <= 0
UNION ALL SELECT symbol, bar_date, 'negative_volume' FROM clean WHERE volume < 0"""

BAR_GAP_REPORT = f"""WITH {CLEAN},
days AS (SELECT DISTINCT bar_date FROM clean),
span AS (SELECT symbol, min(bar_date) AS f, max(bar_date) AS l FROM clean GROUP BY symbol),
missing AS (
  SELECT s.symbol, d.bar_date AS missing_date
  FROM span s JOIN days d ON d.bar_date > s.f AND d.bar_date < s.l
  WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.symbol = s.symbol AND c.bar_date = d.bar_date)
),
numbered AS (
  SELECT m.*, (SELECT count(*) FROM days d WHERE d.bar_date <= m.missing_date) AS di
  FROM missing m
),
runs AS (
  SELECT *, di - row_number() OVER (PARTITION BY symbol ORDER BY di) AS grp FROM numbered
)
SELECT symbol, missing_date,
       CAST(count(*) OVER (PARTITION BY symbol, grp) AS INTEGER) AS gap_len
FROM runs"""

INSTRUMENT_COVERAGE = f"""WITH {CLEAN},
syms AS (SELECT symbol FROM instruments UNION SELECT symbol FROM clean)
SELECT s.symbol, i.symbol IS NOT NULL AS in_master,
       min(c.bar_date) AS first_bar, max(c.bar_date) AS last_bar, count(c.bar_date) AS n_bars,
       count(CASE WHEN c.bar_date < i.listed_on THEN 1 END) AS n_before_listing,
       count(CASE WHEN c.bar_date >= i.delisted_on THEN 1 END) AS n_after_delisting
FROM syms s LEFT JOIN instruments i ON i.symbol = s.symbol
            LEFT JOIN clean c ON c.symbol = s.symbol
GROUP BY s.symbol, i.symbol"""

TICKS = f"""ticks AS (
  SELECT tick_id, {_clean('symbol')} AS symbol, venue_code, traded_at, received_at,
         {_nan('price')} AS price, size, trade_cond, n_copies
  FROM (
    SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY received_at, traded_at,
             symbol, venue_code, price, size, trade_cond) AS rn,
           count(*) OVER (PARTITION BY tick_id) AS n_copies
    FROM trade_ticks)
  WHERE rn = 1
),
valid AS (SELECT * FROM ticks WHERE price > 0 AND size > 0)"""

DEDUP_TICKS = f"""WITH {TICKS}
SELECT * FROM ticks"""

_OHLCV = """arg_min(price, (traded_at, tick_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (traded_at, tick_id)) AS close, CAST(sum(size) AS BIGINT) AS volume,
       count(*) AS n_trades"""

TICKS_TO_DAILY_BARS = f"""WITH {TICKS}
SELECT symbol, {_utc_date('traded_at')} AS trade_date, {_OHLCV}
FROM valid GROUP BY symbol, {_utc_date('traded_at')}"""

TICK_MINUTE_BARS = f"""WITH {TICKS}
SELECT symbol, date_trunc('minute', traded_at) AS minute_start, {_OHLCV}
FROM valid GROUP BY symbol, date_trunc('minute', traded_at)"""

LATE_TICK_REPORT = f"""WITH {TICKS},
d AS (SELECT {_utc_date('traded_at')} AS trade_date, venue_code,
             (epoch_us(received_at) - epoch_us(traded_at)) / 1e6 AS delay FROM ticks)
SELECT trade_date, venue_code, count(*) AS n_ticks,
       count(CASE WHEN delay > 60 THEN 1 END) AS n_late, max(delay) AS max_delay_seconds
FROM d GROUP BY trade_date, venue_code"""

BAND_BREACHES = f"""WITH {TICKS},
{RETURNS},
days AS (SELECT DISTINCT symbol, {_utc_date('traded_at')} AS trade_date FROM valid),
band AS (
  SELECT d.symbol, d.trade_date, arg_max(c.close, r.bar_date) AS prev_close,
         avg(r.daily_return) AS m, stddev_samp(r.daily_return) AS s
  FROM days d JOIN rets r ON r.symbol = d.symbol AND r.bar_date < d.trade_date
  JOIN clean c ON c.symbol = r.symbol AND c.bar_date = r.bar_date GROUP BY ALL
),
out AS (
  SELECT v.symbol, b.trade_date, v.traded_at, v.tick_id, v.price, v.price / b.prev_close - 1 AS g
  FROM valid v JOIN band b ON b.symbol = v.symbol AND b.trade_date = {_utc_date('v.traded_at')}
  WHERE b.prev_close > 0 AND NOT isnan(b.prev_close) AND s IS NOT NULL AND abs(v.price / b.prev_close - 1 - m) > 3 * s
)
SELECT symbol, trade_date, min(traded_at) AS first_breach_at, arg_min(price, (traded_at, tick_id)) AS breach_price,
       arg_min(g, (traded_at, tick_id)) AS breach_return, count(*) AS n_breaches
FROM out GROUP BY symbol, trade_date"""

REQUEST_QUOTES = f"""WITH {TICKS},
{REQUESTS},
sides AS (
  SELECT request_id, requested_at, 1 AS side, symbol_a AS symbol FROM req
  UNION ALL SELECT request_id, requested_at, 2, symbol_b FROM req
),
q AS (
  SELECT s.request_id, s.side, arg_max(v.price, (v.traded_at, v.tick_id)) AS price, max(v.traded_at) AS traded_at
  FROM sides s JOIN valid v ON v.symbol = s.symbol AND v.received_at <= s.requested_at
  WHERE s.symbol <> '' GROUP BY ALL
)
SELECT r.request_id, r.symbol_a, a.price AS price_a, a.traded_at AS traded_at_a,
       r.symbol_b, b.price AS price_b, b.traded_at AS traded_at_b
FROM req r LEFT JOIN q a ON a.request_id = r.request_id AND a.side = 1
LEFT JOIN q b ON b.request_id = r.request_id AND b.side = 2"""

INTRADAY_REALIZED_VOLATILITY = f"""WITH {TICKS},
b AS (
  SELECT symbol, {_utc_date('traded_at')} AS trade_date,
         epoch_us(traded_at) // 300000000 AS bucket,
         arg_max(price, (traded_at, tick_id)) AS px
  FROM valid GROUP BY ALL
),
l AS (
  SELECT symbol, trade_date,
         ln(px / lag(px) OVER (PARTITION BY symbol, trade_date ORDER BY bucket)) AS lr
  FROM b
)
SELECT symbol, trade_date, CAST(count(lr) AS INTEGER) AS n_intervals,
       CASE WHEN count(lr) > 0 THEN sqrt(sum(lr * lr)) END AS realized_vol
FROM l GROUP BY symbol, trade_date"""

TICK_BAR_RECONCILIATION = f"""WITH {TICKS},
{CLEAN},
tb AS (
  SELECT symbol, {_utc_date('traded_at')} AS trade_date,
         arg_max(price, (traded_at, tick_id)) AS close, CAST(sum(size) AS BIGINT) AS volume
  FROM valid GROUP BY ALL
)
SELECT t.symbol, t.trade_date, t.close AS tick_close, c.close AS vendor_close,
       CASE WHEN c.close <> 0 THEN t.close / c.close - 1 END AS rel_diff,
       t.volume AS tick_volume, c.volume AS vendor_volume
FROM tb t JOIN clean c ON c.symbol = t.symbol AND c.bar_date = t.trade_date"""

VENUE_VOLUME_SHARE = f"""WITH {TICKS},
g AS (
  SELECT symbol, {_utc_date('traded_at')} AS trade_date, venue_code,
         CAST(sum(size) AS BIGINT) AS volume
  FROM valid GROUP BY ALL
)
SELECT *, volume / sum(volume) OVER (PARTITION BY symbol, trade_date) AS share FROM g"""


_MOVED = "(t.{c} IS NULL) <> (n.{c} IS NULL) OR abs(n.{c} - t.{c}) > 0.000001 * abs(t.{c})"

OUTDATED_VERDICTS = f"""SELECT r.request_id, r.user_id, t.outcome AS outcome_then, n.outcome AS outcome_now,
       t.stddev_a AS stddev_a_then, n.stddev_a AS stddev_a_now, t.stddev_b AS stddev_b_then, n.stddev_b AS stddev_b_now
FROM compare_requests r
JOIN ({PAIR_VERDICT_AS_REQUESTED}) t ON t.request_id = r.request_id
JOIN ({COMPARE_PAIR_VOLATILITY}) n ON n.request_id = r.request_id
WHERE t.outcome <> n.outcome OR {_MOVED.format(c='stddev_a')} OR {_MOVED.format(c='stddev_b')}"""


def queries() -> dict[str, str]:
    """Job name -> reference SQL, for every job that has one."""
    names = [
        "ingest_daily_bars",
        "quarantine_bad_bars",
        "point_in_time_bars",
        "symbol_history",
        "bars_in_date_range",
        "daily_returns",
        "risk_profile",
        "yearly_risk_profile",
        "monthly_risk_profile",
        "rolling_volatility_21d",
        "return_histogram",
        "period_total_return",
        "return_bands",
        "sigma_bands",
        "band_coverage",
        "profile_rounded_text",
        "band_truncated_text",
        "universe_least_volatile",
        "volatility_ranking",
        "top_volatile_symbols",
        "compare_pairs",
        "pick_preferred",
        "preferred_bands",
        "compare_pair_volatility",
        "pair_dashboard_headline",
        "pair_chart_points",
        "request_validation",
        "pair_verdict_as_requested",
        "outdated_verdicts",
        "efficient_symbols",
        "max_drawdown",
        "volatility_regime_transitions",
        "preference_backtest",
        "market_beta",
        "calm_stock_backtest",
        "one_day_verdicts",
        "watchlist_basket_volatility",
        "aligned_pair_volatility",
        "watchlist_least_volatile",
        "clean_watchlists",
        "watchlist_risk_summary",
        "symbol_demand",
        "unresolved_symbols",
        "sector_least_volatile",
        "sector_volatility_summary",
        "bar_quality_summary",
        "restated_bars",
        "ohlc_violations",
        "bar_gap_report",
        "instrument_coverage",
        "dedup_ticks",
        "ticks_to_daily_bars",
        "tick_minute_bars",
        "late_tick_report",
        "intraday_realized_volatility",
        "tick_bar_reconciliation",
        "venue_volume_share",
    ]
    g = globals()
    return {n: g[n.upper()] for n in names}
