, f AS (SELECT make_timestamp(epoch_us(updated_at)) AS at, paused FROM pause_flags)
SELECT b.ticker, b.ts, coalesce((SELECT f.paused FROM f WHERE f.at <= b.ts ORDER BY f.at DESC, f.paused DESC LIMIT 1), false) AS paused
FROM bars b
