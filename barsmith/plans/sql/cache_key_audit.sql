-- standalone
SELECT reply_key, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE reply_key <> sha256(model || ':' || prompt))::BIGINT AS mismatched,
  count(DISTINCT body)::BIGINT AS bodies
FROM model_replies GROUP BY 1 HAVING mismatched > 0 OR bodies > 1
