-- standalone
WITH ids AS (SELECT DISTINCT order_id FROM order_history),
e AS (SELECT order_id, make_timestamp(epoch_us(ts)) AS ts,
        CASE WHEN upper(trim(status)) LIKE '%FILLED%' THEN 'filled'
             WHEN upper(trim(status)) LIKE '%CANCEL%' OR upper(trim(status)) LIKE '%REJECT%'
               OR upper(trim(status)) LIKE '%FAIL%' THEN 'failed' END AS o
      FROM order_status_log WHERE ts <= placed_ts + INTERVAL 20 SECOND),
d AS (SELECT order_id, arg_min(struct_pack(o, ts), struct_pack(ts, p := CASE WHEN o = 'filled' THEN 0 ELSE 1 END)) AS x
      FROM e WHERE o IS NOT NULL GROUP BY 1)
SELECT ids.order_id, coalesce(x.o, 'unresolved') AS outcome, x.ts AS decided_ts FROM ids LEFT JOIN d USING (order_id)
