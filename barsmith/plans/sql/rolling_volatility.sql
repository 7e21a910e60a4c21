, r AS (SELECT *, CASE WHEN lag(close) OVER (PARTITION BY ticker ORDER BY ts) = 0 THEN NULL
                       ELSE close / lag(close) OVER (PARTITION BY ticker ORDER BY ts) - 1 END AS ret1 FROM bars)
SELECT ticker, ts, ret1,
  CASE WHEN count(ret1) OVER w >= 5 THEN coalesce(stddev_samp(ret1) OVER w, 0) ELSE 0 END AS intraday_vol
FROM r WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
