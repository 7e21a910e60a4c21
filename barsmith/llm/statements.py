"""DuckDB statements of what some corpus queries return, over a view ``documents``."""

COMMON_LINES_DROPPED = r"""
with lines as (
  select doc_id, unnest(string_split(coalesce(text, ''), chr(10))) as line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) as number
  from documents),
keys as (
  select *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
  from lines),
common as (select key from keys where key <> '' group by key having count(distinct doc_id) >= 10)
select doc_id, count(*) as n_lines, count(*) filter (key in (from common)) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by number) filter (key not in (from common)), '')) as kept_sha256
from keys group by doc_id
"""

EXACT_COPIES = r"""
with digests as (
  select doc_id, length(coalesce(text, '')) as n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) as text_sha256
  from documents)
select doc_id, first_value(doc_id) over same as keep_id,
       count(*) over (partition by text_sha256) as group_size,
       doc_id = first_value(doc_id) over same as kept, text_sha256
from digests window same as (partition by text_sha256 order by n_chars desc, doc_id)
"""
