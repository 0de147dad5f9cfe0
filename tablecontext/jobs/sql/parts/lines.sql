-- The relation `source_rows` rendered under the relation `plans`.
WITH printed AS (
    SELECT *, {{cleaned_texts}} AS texts FROM source_rows JOIN plans USING (table_name)
), pieces AS (
    SELECT *,
           array_to_string([coalesce(texts[list_position(names, k)], 'null')
                            FOR k IN if(len(primary_key) = 0, names[1:1], primary_key)], '-')
               AS record_key,
           table_name || '/' || record_key AS label,
           texts[list_position(names, time_column)] AS event_time,
           [names[i] || ': ' || texts[i] FOR i IN generate_series(1, len(names))
            IF NOT list_contains(primary_key, names[i]) AND names[i] IS DISTINCT FROM time_column]
               AS field_list,
           [l.target || '/' || list_reduce([texts[list_position(names, n)] FOR n IN l.names],
                                           lambda a, b: a || '-' || b) FOR l IN links] AS link_list,
           list_aggregate(field_list, 'string_agg', '; ') AS fields,
           list_aggregate(link_list, 'string_agg', ' and ') AS targets
    FROM printed
)
SELECT * EXCLUDE (names, raws, texts, field_list, fields, targets),
       CASE
           WHEN layer = 'memory' THEN concat(
               label, ' is a ', regexp_replace(table_name, 's$', ''),
               ' in the public dataset. Known details: ', coalesce(fields, 'none recorded'), '.',
               ' Belongs to ' || targets || '.')
           WHEN layer = 'episode' THEN concat(
               'On ' || replace(event_time[:19], 'T', ' ') || 'Z, ', label, ' was recorded',
               ' with ' || fields, '.', ' Belongs to ' || targets || '.')
           WHEN fields IS NOT NULL THEN concat(
               label, ' - ', fields, '.', ' Belongs to ' || targets || '.')
           ELSE label || coalesce(' links ' || targets || '.', ' has no additional fields.')
       END AS line
FROM pieces
