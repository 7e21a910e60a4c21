-- standalone
WITH k AS (
  SELECT log_file, line_no, value,
    regexp_matches(value, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - ', 's') AS shaped
  FROM bot_log WHERE contains(value, 'INFO') OR contains(value, 'ERROR') OR contains(value, 'CRITICAL'))
SELECT log_file, line_no,
  CASE WHEN shaped THEN strptime(substr(value, 1, 23), '%Y-%m-%d %H:%M:%S,%g') END AS log_time,
  CASE WHEN shaped THEN regexp_extract(value, '^\S+ \S+ - (\w+) - ', 1) END AS level,
  CASE WHEN shaped THEN regexp_extract(value, '^\S+ \S+ - \w+ - (.*)$', 1, 's') ELSE value END AS message
FROM k
