SELECT ticker, ts,
  CASE WHEN CAST(local_ts AS TIME) BETWEEN TIME '09:30:00' AND TIME '16:00:00' THEN 'regular'
       WHEN CAST(local_ts AS TIME) BETWEEN TIME '04:00:00' AND TIME '20:00:00' THEN 'extended'
       ELSE 'closed' END AS phase
FROM nyb
