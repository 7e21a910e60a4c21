, s AS (SELECT DISTINCT session FROM nyb),
i AS (SELECT session, row_number() OVER (ORDER BY session) - 1 AS i FROM s)
SELECT session, CASE WHEN i % 3 < 2 THEN CAST(i // 3 + 1 AS INTEGER) END AS fold FROM i
