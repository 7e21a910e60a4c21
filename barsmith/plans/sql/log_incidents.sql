-- standalone
WITH l AS (
  SELECT log_file, line_no, value,
    regexp_matches(value, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - ', 's') AS head
  FROM bot_log),
o AS (SELECT *, max(CASE WHEN head THEN line_no END) OVER (PARTITION BY log_file ORDER BY line_no) AS entry_no FROM l),
g AS (
  SELECT log_file, entry_no, max(value) FILTER (head) AS value, count(*) FILTER (NOT head) AS detail_lines,
    coalesce(string_agg(value, chr(10) ORDER BY line_no) FILTER (NOT head), '') AS details
  FROM o WHERE entry_no IS NOT NULL GROUP BY 1, 2)
SELECT log_file, entry_no AS line_no, try_strptime(substr(value, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS log_time,
  regexp_extract(value, '^\S+ \S+ - (\w+) - ', 1) AS level,
  regexp_extract(value, '^\S+ \S+ - \w+ - (.*)$', 1, 's') AS message, detail_lines, details
FROM g WHERE regexp_extract(value, '^\S+ \S+ - (\w+) - ', 1) IN ('ERROR', 'CRITICAL')
