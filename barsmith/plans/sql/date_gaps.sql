, days AS (SELECT DISTINCT ticker, session AS day FROM nyb
           WHERE session BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
allr AS (SELECT ticker, day FROM days UNION SELECT DISTINCT ticker, DATE '2024-12-31' FROM days),
prev AS (SELECT ticker, day, coalesce(lag(day) OVER (PARTITION BY ticker ORDER BY day), DATE '2024-01-01') AS p FROM allr)
SELECT ticker, CAST(p + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(day - INTERVAL 1 DAY AS DATE) AS gap_end
FROM prev WHERE day - p > 1
