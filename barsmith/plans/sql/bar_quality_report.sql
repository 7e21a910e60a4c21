-- standalone
WITH raw AS (
  SELECT *, upper(trim(ticker)) AS nt, make_timestamp(window_start // 1000) AS ts FROM minute_bars),
rep AS (
  SELECT nt, sum(n - 1) AS repeat_rows FROM (
    SELECT upper(trim(ticker)) AS nt, count(*) AS n FROM minute_bars
    GROUP BY ticker, volume, open, close, high, low, window_start, transactions, source_file) GROUP BY 1),
con AS (
  SELECT nt, count(*) AS conflict_keys FROM (
    SELECT nt, ts FROM (SELECT DISTINCT nt, ts, ticker, volume, open, close, high, low, window_start, transactions FROM raw)
    GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1),
base AS (
  SELECT nt,
    count(*) AS rows,
    count(*) FILTER (WHERE open IS NULL OR CAST(open AS VARCHAR) ILIKE '%nan%' OR high IS NULL OR CAST(high AS VARCHAR) ILIKE '%nan%'
                      OR low IS NULL OR CAST(low AS VARCHAR) ILIKE '%nan%' OR close IS NULL OR CAST(close AS VARCHAR) ILIKE '%nan%') AS null_price_rows,
    count(*) FILTER (WHERE volume IS NULL) AS null_volume_rows,
    count(*) FILTER (WHERE high < low) AS bad_range_rows,
    count(*) FILTER (WHERE volume = 0) AS zero_volume_rows,
    count(*) FILTER (WHERE TRY_CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})\.csv(\.gz)?$', 1) AS DATE)
                      > CAST((ts AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE)) AS late_rows,
    count(*) FILTER (WHERE ticker <> nt) AS odd_ticker_rows
  FROM raw GROUP BY 1)
SELECT b.nt AS ticker, rows, coalesce(repeat_rows, 0)::BIGINT AS repeat_rows,
       coalesce(conflict_keys, 0)::BIGINT AS conflict_keys, null_price_rows, null_volume_rows,
       bad_range_rows, zero_volume_rows, late_rows, odd_ticker_rows
FROM base b LEFT JOIN rep USING (nt) LEFT JOIN con USING (nt)
