, e AS (SELECT ticker, ts AS entry_ts, price AS entry_price FROM priced WHERE bull AND price IS NOT NULL),
c AS (SELECT e.*, b.ts AS bts, b.close AS c,
        CASE WHEN b.close >= e.entry_price * 1.01 THEN 'TP' WHEN b.close <= e.entry_price * 0.995 THEN 'SL' END AS hit
      FROM e JOIN bars b ON b.ticker = e.ticker AND b.ts > e.entry_ts AND b.ts <= e.entry_ts + INTERVAL 60 MINUTE),
h AS (SELECT ticker, entry_ts, arg_min(struct_pack(bts, c, hit), bts) FILTER (WHERE hit IS NOT NULL) AS fh,
             arg_max(struct_pack(bts, c), bts) AS lt FROM c GROUP BY 1, 2)
SELECT e.ticker, e.entry_ts, e.entry_price,
  CASE WHEN fh IS NOT NULL THEN fh.bts ELSE lt.bts END AS exit_ts,
  CASE WHEN fh IS NOT NULL THEN fh.c ELSE lt.c END AS exit_price,
  CASE WHEN fh IS NOT NULL THEN fh.hit WHEN lt IS NOT NULL THEN 'TIME' END AS reason
FROM e LEFT JOIN h USING (ticker, entry_ts)
