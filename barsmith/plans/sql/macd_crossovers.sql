SELECT ticker, ts, macd, macd_signal, bull, bear FROM crosses
