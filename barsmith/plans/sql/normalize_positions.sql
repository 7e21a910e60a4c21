-- standalone
SELECT account_id, make_timestamp(epoch_us(snapshot_ts)) AS snapshot_ts,
  upper(substr(code, instr(code, '.') + 1)) AS ticker, qty,
  coalesce(last_price, nominal_price, CASE WHEN market_val IS NOT NULL THEN CASE WHEN qty = 0 THEN 0.0 ELSE market_val / qty END END) AS price
FROM position_snapshots
