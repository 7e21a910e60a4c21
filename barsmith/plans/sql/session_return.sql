, s AS (SELECT *, first_value(open) OVER (PARTITION BY ticker, session ORDER BY ts) AS session_open FROM nyb)
SELECT ticker, ts, session, session_open,
       CASE WHEN session_open = 0 THEN NULL ELSE (close - session_open) / session_open END AS ret FROM s
