SELECT ticker, ts, close, volume, CAST(row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) AS INTEGER) AS rank
FROM bars QUALIFY rank <= 20
