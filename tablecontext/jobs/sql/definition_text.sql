WITH stated AS (
    SELECT rel_id, layer, row_estimate AS row_count
    FROM ({{classify_tables}}) JOIN db_relations USING (rel_id))
FROM ({{definition_markdown}})
