-- Clean bars: normalized, validated, one row per (ticker, ts), latest delivery first.
norm AS (
  SELECT upper(trim(ticker)) AS ticker,
         make_timestamp(window_start // 1000) AS ts,
         CASE WHEN CAST(open AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE open END AS open,
         CASE WHEN CAST(high AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE high END AS high,
         CASE WHEN CAST(low AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE low END AS low,
         CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS close,
         CASE WHEN CAST(volume AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE volume END AS volume,
         transactions,
         TRY_CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})\.csv(\.gz)?$', 1) AS DATE) AS delivered
  FROM minute_bars),
bars AS (
  SELECT ticker, ts, open, high, low, close, volume, transactions FROM norm
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND high >= low AND volume IS NOT NULL AND volume >= 0
  QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY delivered DESC NULLS LAST,
      volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
      low DESC NULLS LAST, transactions DESC NULLS LAST) = 1),
nyb AS (
  SELECT *, (ts AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS local_ts,
         CAST((ts AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS session
  FROM bars),
five_raw AS (
  SELECT ticker, time_bucket(INTERVAL 5 MINUTE, ts) AS ts,
         arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, ts) AS close, sum(volume) AS volume
  FROM bars GROUP BY 1, 2),
five AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts) - 1 AS rn FROM five_raw),
ema AS (
  SELECT *,
    list_reduce(list(close) OVER w, lambda e, x: e + (2.0 / 13) * (x - e)) AS e12,
    list_reduce(list(close) OVER w, lambda e, x: e + (2.0 / 27) * (x - e)) AS e26
  FROM five WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
macd_raw AS (
  SELECT *, CASE WHEN rn >= 25 THEN e12 - e26 END AS macd FROM ema),
macd AS (
  SELECT *, CASE WHEN rn >= 33 THEN list_reduce(list_filter(list(macd) OVER w, lambda x: x IS NOT NULL),
                                                  lambda e, x: e + (2.0 / 10) * (x - e)) END AS macd_signal,
         CASE WHEN rn >= 19 THEN avg(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma
  FROM macd_raw WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
crosses AS (
  SELECT *,
    coalesce(macd > macd_signal AND lag(macd) OVER w <= lag(macd_signal) OVER w, false) AS bull,
    coalesce(macd < macd_signal AND lag(macd) OVER w >= lag(macd_signal) OVER w, false) AS bear
  FROM macd WINDOW w AS (PARTITION BY ticker ORDER BY ts)),
priced AS (
  SELECT c.*, f.ts AS fine_ts, f.close AS price
  FROM crosses c ASOF LEFT JOIN bars f ON c.ticker = f.ticker AND c.ts >= f.ts)
