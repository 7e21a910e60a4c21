SELECT ticker, ts, open, high, low, close, volume FROM five_raw
