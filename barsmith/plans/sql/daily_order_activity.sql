-- standalone
SELECT account_id, CAST(substr(create_time, 1, 10) AS DATE) AS day, count(*)::BIGINT AS orders,
  count(*) FILTER (WHERE upper(order_status) = 'FILLED_ALL')::BIGINT AS filled,
  count(*) FILTER (WHERE upper(order_status) = 'FILLED_PART')::BIGINT AS partial,
  count(*) FILTER (WHERE upper(order_status) LIKE '%CANCEL%')::BIGINT AS cancelled,
  count(*) FILTER (WHERE upper(order_status) LIKE '%FAIL%')::BIGINT AS failed,
  count(*) FILTER (WHERE upper(trd_side) = 'BUY')::BIGINT AS buys,
  count(*) FILTER (WHERE upper(trd_side) = 'SELL')::BIGINT AS sells,
  sum(dealt_qty)::BIGINT AS filled_qty
FROM (SELECT DISTINCT * FROM order_history) GROUP BY 1, 2
