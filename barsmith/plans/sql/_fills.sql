-- standalone helper: distinct filled records as fills
fills AS (
  SELECT account_id, order_id AS seq,
    ((strptime(substr(create_time, 1, 19), '%Y-%m-%d %H:%M:%S')
      + INTERVAL 1 MILLISECOND * coalesce(
          TRY_CAST(nullif(regexp_extract(create_time, '\|\s*(\d+)\s*ms', 1), '') AS BIGINT),
          TRY_CAST(rpad(substr(nullif(regexp_extract(create_time, '^.{19}\.(\d+)', 1), ''), 1, 3), 3, '0') AS BIGINT),
          0)) AT TIME ZONE 'America/New_York') AT TIME ZONE 'UTC' AS ts,
    upper(substr(code, instr(code, '.') + 1)) AS ticker, trd_side AS side, dealt_qty AS qty, dealt_avg_price AS price
  FROM (SELECT DISTINCT * FROM order_history)
  WHERE upper(order_status) LIKE '%FILLED%' AND dealt_qty > 0),
costs AS (
  SELECT *, CASE WHEN side IN ('BUY', 'SELL') THEN qty * 0.005 + qty * price * 1 / 10000 ELSE 0 END AS fee
  FROM fills),
flows AS (
  SELECT *, CASE WHEN side = 'BUY' THEN -(qty * price) - fee ELSE qty * price - fee END AS cash_flow FROM costs),
signed AS (
  SELECT *, CASE WHEN side = 'BUY' THEN qty ELSE -qty END AS d FROM fills),
held AS (
  SELECT *, s - least(0, min(s) OVER (PARTITION BY account_id, ticker ORDER BY ts, seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS h
  FROM (SELECT *, sum(d) OVER (PARTITION BY account_id, ticker ORDER BY ts, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM signed)),
episodes AS (
  SELECT *, max(CASE WHEN h <= 0 THEN rn END) OVER (PARTITION BY account_id, ticker) AS last_reset,
            last_value(h) OVER (PARTITION BY account_id, ticker ORDER BY ts, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final_h,
            last_value(price) OVER (PARTITION BY account_id, ticker ORDER BY ts, seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_price
  FROM (SELECT *, row_number() OVER (PARTITION BY account_id, ticker ORDER BY ts, seq) AS rn FROM held)),
positions AS (
  SELECT account_id, ticker, CAST(any_value(final_h) AS BIGINT) AS qty,
    list_reduce(list_prepend(struct_pack(avg := 0.0, held := 0::BIGINT, d := 0::BIGINT, p := 0.0),
                             list(struct_pack(avg := 0.0, held := 0::BIGINT, d := d, p := price) ORDER BY ts, seq)),
      lambda acc, x: CASE WHEN x.d > 0
        THEN struct_pack(avg := (acc.avg * acc.held + x.d * x.p) / (acc.held + x.d), held := acc.held + x.d, d := 0::BIGINT, p := 0.0)
        ELSE struct_pack(avg := acc.avg, held := acc.held + x.d, d := 0::BIGINT, p := 0.0) END).avg AS avg_cost,
    any_value(last_price) AS last_price
  FROM episodes WHERE final_h > 0 AND (last_reset IS NULL OR rn > last_reset)
  GROUP BY 1, 2)
