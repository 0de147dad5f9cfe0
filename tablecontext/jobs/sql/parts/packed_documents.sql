-- The relation `lines` as documents of the default size.
WITH sizes AS (SELECT 1000 AS batch_size, 24000 AS budget),
bodies AS (
    SELECT table_name, layer, kind, source_system, primary_key, doc_index, batch_no,
           min(n) AS row_from, max(n) AS row_to, count(*) AS row_count,
           min(event_time) AS event_start, max(event_time) AS event_end,
           string_agg(line || chr(10), '' ORDER BY n) AS body
    FROM ({{placed_lines}}) GROUP BY ALL
)
SELECT * EXCLUDE (body),
       if(layer = 'episode', 'episodes', 'rows') AS part_name,
       printf('pg::public.%s::%s::%05d', table_name, part_name, doc_index) AS id,
       printf('public.%s (%s %d-%d).md', table_name, part_name, row_from, row_to) AS filename,
       concat_ws(repeat(chr(10), 2),
           printf('# public.%s - %s %d-%d', table_name, part_name, row_from, row_to),
           printf('%s from public.%s, a %s %s. Each line is one row identified by %s.',
                  if(layer = 'episode', 'Time-ordered events', 'Records'), table_name,
                  source_system, kind,
                  if(len(primary_key) = 0, 'position', array_to_string(primary_key, ' and '))),
           body) AS text
FROM bodies
