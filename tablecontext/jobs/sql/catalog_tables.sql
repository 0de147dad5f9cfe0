SELECT rel_id, schema_name, table_name, if(relkind = 'v', 'view', 'table') AS kind,
       row_number() OVER (PARTITION BY schema_name ORDER BY relkind, table_name, rel_id)::INT
           AS table_order,
       table_comment,
       CASE relkind WHEN 'v' THEN
           regexp_replace(view_sql, '^' || {{white_space}} || '|' || {{white_space}} || '$', '', 'g')
       END AS view_sql
FROM db_relations WHERE relkind IN ('p', 'r', 'v') AND NOT is_partition
