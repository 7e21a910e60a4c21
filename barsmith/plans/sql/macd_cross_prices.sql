SELECT ticker, ts, macd, macd_signal, price FROM priced WHERE bull
