-- with fills
, f AS (SELECT *, CAST((ts AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS session FROM fills),
b AS (SELECT ticker, ts + INTERVAL 1 MINUTE AS ended, close,
        CAST((ts AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE) AS session FROM bars),
p AS (SELECT f.*, b.close AS market FROM f ASOF LEFT JOIN b
        ON f.ticker = b.ticker AND f.session = b.session AND f.ts >= b.ended)
SELECT ticker, count(*) AS fills, count(market) AS priced,
  10000 * sum(CASE WHEN side = 'BUY' THEN qty * (price - market) ELSE qty * (market - price) END)
    / nullif(sum(qty * market), 0) AS slippage_bps
FROM p GROUP BY 1
