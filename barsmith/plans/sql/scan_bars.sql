SELECT ticker, ts, open, high, low, close, volume FROM bars
WHERE ts >= TIMESTAMP '2024-01-02 14:30:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'
