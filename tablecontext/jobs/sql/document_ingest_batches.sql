WITH grouped AS (
    SELECT *, (row_number() OVER (PARTITION BY source_name, batch_no ORDER BY doc_index) - 1) // 20
                  AS group_no
    FROM (SELECT *, if(source_layer = 'ontology', 'definitions', 'public.' || table_name)
                        AS source_name
          FROM ({{corpus_items}}) WHERE collection IS NULL))
SELECT source_name,
       row_number() OVER (PARTITION BY source_name ORDER BY batch_no, group_no) - 1 AS request_index,
       count(*)::INT AS document_count, string_agg(id, ',' ORDER BY doc_index) AS ids,
       sum(strlen(text))::BIGINT AS text_bytes
FROM grouped GROUP BY source_name, batch_no, group_no
