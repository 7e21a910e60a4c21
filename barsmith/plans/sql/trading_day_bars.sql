SELECT ticker, ts, open, high, low, close, volume FROM nyb
WHERE isodow(session) <= 5
  AND session NOT IN (SELECT holiday_date FROM market_holidays WHERE NOT early_close)
