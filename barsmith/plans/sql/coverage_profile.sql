, per_day AS (SELECT ticker, session, count(*) AS n FROM nyb GROUP BY 1, 2)
SELECT ticker, sum(n)::BIGINT AS rows, count(*)::BIGINT AS days, min(n)::BIGINT AS min_rows_per_day,
       max(n)::BIGINT AS max_rows_per_day
FROM per_day GROUP BY ROLLUP (ticker)
