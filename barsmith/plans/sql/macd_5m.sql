SELECT ticker, ts, close, macd, macd_signal, macd - macd_signal AS macd_hist FROM macd
