, j AS (SELECT b.ticker, b.ts, b.close, m.macd, m.macd_signal, m.macd - m.macd_signal AS macd_hist, m.sma
        FROM bars b LEFT JOIN macd m ON b.ticker = m.ticker AND b.ts = m.ts)
SELECT ticker, ts, close,
  last_value(macd IGNORE NULLS) OVER w AS macd, last_value(macd_signal IGNORE NULLS) OVER w AS macd_signal,
  last_value(macd_hist IGNORE NULLS) OVER w AS macd_hist, last_value(sma IGNORE NULLS) OVER w AS sma
FROM j WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
