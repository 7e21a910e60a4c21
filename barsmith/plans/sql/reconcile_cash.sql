-- with fills
, snaps AS (
  SELECT account_id, snapshot_ts, cash,
    lag(snapshot_ts) OVER w AS prev_ts, cash - lag(cash) OVER w AS change
  FROM (SELECT account_id, snapshot_ts, max(cash) AS cash FROM cash_snapshots GROUP BY 1, 2)
  WINDOW w AS (PARTITION BY account_id ORDER BY snapshot_ts)),
moved AS (
  SELECT s.account_id, s.snapshot_ts, s.prev_ts, s.change, count(f.seq) AS fills,
    coalesce(sum(CASE WHEN f.side = 'BUY' THEN -f.qty * f.price ELSE f.qty * f.price END), 0) AS traded
  FROM snaps s LEFT JOIN fills f
    ON f.account_id = s.account_id AND f.ts > s.prev_ts AND f.ts <= s.snapshot_ts
  WHERE s.prev_ts IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT *, CASE WHEN abs(change - traded) < 0.0001 THEN 0 ELSE change - traded END AS unexplained FROM moved
