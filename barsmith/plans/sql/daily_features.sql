, d AS (SELECT *, CAST(ts AS DATE) AS date,
          close / lag(close) OVER (PARTITION BY ticker, CAST(ts AS DATE) ORDER BY ts) - 1 AS r FROM bars),
g AS (SELECT ticker, date, arg_min(open, ts) AS open, arg_max(close, ts) AS close, max(high) AS high,
         min(low) AS low, sum(volume) AS vol, sum(close * volume) AS cv, stddev_samp(r) AS sd, count(r) AS nr
      FROM d GROUP BY 1, 2)
SELECT ticker, date, round(open, 4) AS open, round(close, 4) AS close, round(high, 4) AS high,
       round(low, 4) AS low, CAST(trunc(vol) AS BIGINT) AS volume,
       round(CASE WHEN open = 0 THEN 0 ELSE (close - open) / open END, 6) AS "return",
       round(CASE WHEN open = 0 THEN 0 ELSE (high - low) / open END, 6) AS hl_range,
       round(CASE WHEN vol = 0 THEN close ELSE cv / vol END, 4) AS vwap,
       round(CASE WHEN nr >= 2 THEN sd ELSE 0 END, 6) AS intraday_vol
FROM g
