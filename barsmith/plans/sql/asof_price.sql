SELECT ticker, ts, fine_ts, price FROM priced
