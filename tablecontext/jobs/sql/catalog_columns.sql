SELECT rel_id, row_number() OVER (PARTITION BY rel_id ORDER BY ordinal)::INT AS column_no,
       column_name, data_type, is_nullable = 'YES' AS nullable,
       CASE WHEN contains(column_default, 'nextval(') THEN 'auto-generated'
            WHEN column_default <> '' THEN 'defaults to ' || regexp_replace(
                regexp_replace(column_default, '::[a-zA-Z ]+', '', 'g'), '^''|''$', '', 'g')
       END AS default_text
FROM db_columns SEMI JOIN ({{catalog_tables}}) USING (rel_id)
