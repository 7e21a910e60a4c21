SELECT ticker, ts, open, high, low, close, volume, transactions FROM bars
