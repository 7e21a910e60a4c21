, days AS (SELECT DISTINCT ticker, CAST(ts AS DATE) AS d FROM bars),
keep AS (SELECT ticker, d FROM days QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY d) <= 3)
SELECT b.ticker, b.ts, b.open, b.high, b.low, b.close, b.volume FROM bars b
JOIN keep k ON b.ticker = k.ticker AND CAST(b.ts AS DATE) = k.d
