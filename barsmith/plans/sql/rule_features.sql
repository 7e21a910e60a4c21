, fine AS (
  SELECT ticker, ts, close,
    CASE WHEN sum(volume) OVER w = 0 THEN NULL
         ELSE sum((high + low + close) / 3 * volume) OVER w / sum(volume) OVER w END AS vwap,
    CASE WHEN first_value(open) OVER s = 0 THEN NULL
         ELSE (close - first_value(open) OVER s) / first_value(open) OVER s END AS ret
  FROM nyb
  WINDOW w AS (PARTITION BY ticker, session ORDER BY ts ROWS BETWEEN 389 PRECEDING AND CURRENT ROW),
         s AS (PARTITION BY ticker, session ORDER BY ts)),
r1 AS (SELECT ticker, ts, CASE WHEN lag(close) OVER (PARTITION BY ticker ORDER BY ts) = 0 THEN NULL
                               ELSE close / lag(close) OVER (PARTITION BY ticker ORDER BY ts) - 1 END AS ret1 FROM bars),
vol AS (SELECT ticker, ts,
          CASE WHEN count(ret1) OVER v >= 5 THEN coalesce(stddev_samp(ret1) OVER v, 0) ELSE 0 END AS intraday_vol
        FROM r1 WINDOW v AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))
SELECT p.ticker, p.ts, f.close, f.vwap, p.sma, p.macd, p.macd_signal, p.macd - p.macd_signal AS macd_diff,
  p.high, p.low,
  CASE WHEN f.close = 0 THEN 0.0 ELSE (p.high - p.low) / f.close END AS hl_range,
  v.intraday_vol, f.ret
FROM priced p
LEFT JOIN fine f ON f.ticker = p.ticker AND f.ts = p.fine_ts
LEFT JOIN vol v ON v.ticker = p.ticker AND v.ts = p.fine_ts
