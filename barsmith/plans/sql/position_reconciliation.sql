-- with fills
, snap AS (SELECT account_id, snapshot_ts, upper(substr(code, instr(code, '.') + 1)) AS ticker, qty FROM position_snapshots),
latest AS (SELECT * FROM snap WHERE (account_id, snapshot_ts) IN (SELECT account_id, max(snapshot_ts) FROM snap GROUP BY 1)),
broker AS (SELECT account_id, ticker, sum(qty) AS broker_qty FROM latest GROUP BY 1, 2),
derived AS (SELECT account_id, ticker, qty AS derived_qty FROM positions
            WHERE account_id IN (SELECT account_id FROM position_snapshots)),
j AS (SELECT coalesce(d.account_id, b.account_id) AS account_id, coalesce(d.ticker, b.ticker) AS ticker,
             CAST(coalesce(derived_qty, 0) AS BIGINT) AS derived_qty, CAST(coalesce(broker_qty, 0) AS BIGINT) AS broker_qty
      FROM derived d FULL OUTER JOIN broker b ON d.account_id = b.account_id AND d.ticker = b.ticker)
SELECT account_id, ticker, derived_qty, broker_qty, derived_qty - broker_qty AS diff FROM j WHERE derived_qty <> broker_qty
