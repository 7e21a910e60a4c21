-- with fills
, lastbar AS (SELECT ticker, arg_max(close, ts) AS close FROM bars GROUP BY 1),
mv AS (SELECT p.account_id, sum(p.qty * coalesce(l.close, CASE WHEN p.last_price = 0 THEN p.avg_cost ELSE p.last_price END)) AS market_value
       FROM positions p LEFT JOIN lastbar l USING (ticker) GROUP BY 1),
c AS (SELECT account_id, arg_max(cash, struct_pack(snapshot_ts, cash)) AS cash FROM cash_snapshots GROUP BY 1),
accts AS (SELECT account_id FROM positions UNION SELECT account_id FROM cash_snapshots)
SELECT a.account_id, round(coalesce(c.cash, 2000), 2) AS cash, round(coalesce(mv.market_value, 0), 2) AS market_value,
       round(coalesce(c.cash, 2000) + coalesce(mv.market_value, 0), 2) AS total_assets
FROM accts a LEFT JOIN mv USING (account_id) LEFT JOIN c USING (account_id)
