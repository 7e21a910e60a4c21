, v AS (
  SELECT ticker, ts,
    CASE WHEN sum(volume) OVER w = 0 THEN NULL
         ELSE sum((high + low + close) / 3 * volume) OVER w / sum(volume) OVER w END AS vwap,
    row_number() OVER (PARTITION BY ticker, session ORDER BY ts) AS pos,
    count(*) OVER (PARTITION BY ticker, session) AS cnt
  FROM nyb WINDOW w AS (PARTITION BY ticker, session ORDER BY ts ROWS BETWEEN 389 PRECEDING AND CURRENT ROW))
SELECT ticker, ts, CASE WHEN pos >= least(390, cnt) THEN vwap END AS vwap FROM v
