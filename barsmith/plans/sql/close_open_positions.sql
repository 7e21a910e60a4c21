-- with fills
, res AS (SELECT account_id, ticker, sum(CASE WHEN side = 'BUY' THEN qty ELSE -qty END) AS qty FROM fills GROUP BY 1, 2),
lastbar AS (SELECT ticker, max(ts) AS ts, arg_max(close, ts) AS close FROM bars GROUP BY 1)
SELECT r.account_id, r.ticker, l.ts, 'FLAT' AS side, CAST(r.qty AS BIGINT) AS qty, l.close AS price
FROM res r JOIN lastbar l USING (ticker) WHERE r.qty > 0
