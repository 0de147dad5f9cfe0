WITH fields AS (
    SELECT id, json_object('ids', relations)::VARCHAR AS targets,
           (json_object('pg_schema', 'public', 'pg_table', table_name, 'pg_kind', 'table',
                        'pg_part', if(source_layer = 'episode', 'episode', 'rows'),
                        'pg_database', 'context')::VARCHAR)[2:-2] AS matching,
           concat((json_object('source_layer', source_layer, 'batch_index', doc_index,
                               'row_from', row_from, 'row_to', row_to, 'row_count', row_count,
                               'related_tables', related)::VARCHAR)[2:-2],
                  ',"event_start":"' || event_start || '","event_end":"' || event_end || '"')
               AS additional
    FROM ({{corpus_items}})
    WHERE table_name IN ('products', 'shop_orders') AND row_from IS NOT NULL)
SELECT id, declared,
       '{"id":"' || id || '",'
       || if(declared, '"metadata":{' || matching || '},"additional_metadata":{',
             '"additional_metadata":{' || matching || ',')
       || additional || '},"relations":' || targets || '}' AS envelope
FROM (SELECT *, unnest([true, false]) AS declared FROM fields)
