SELECT ticker, ts, local_ts, session FROM nyb
