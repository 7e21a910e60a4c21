SELECT ticker, ts, close, CASE WHEN rn >= 11 THEN e12 END AS ema FROM ema
