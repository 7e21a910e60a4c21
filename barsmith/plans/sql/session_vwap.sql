SELECT ticker, ts,
  CASE WHEN sum(volume) OVER w = 0 THEN NULL
       ELSE sum((high + low + close) / 3 * volume) OVER w / sum(volume) OVER w END AS vwap
FROM nyb WINDOW w AS (PARTITION BY ticker, session ORDER BY ts ROWS BETWEEN 389 PRECEDING AND CURRENT ROW)
