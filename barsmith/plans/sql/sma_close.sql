SELECT ticker, ts, close, sma FROM macd
