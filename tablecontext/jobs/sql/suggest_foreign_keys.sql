WITH cells AS (
    SELECT table_name, column_name, data_type = 'string' AS is_text, raw
    FROM (SELECT table_name, unnest(names) AS column_name, unnest(raws) AS raw FROM ({{shop_rows}}))
    JOIN ({{catalog_from_files}}) USING (table_name, column_name)
    WHERE data_type IN ('string', 'int', 'bigint')
), profiled AS (
    SELECT DISTINCT *, count(DISTINCT raw) OVER own AS distinct_values,
           distinct_values = count(*) OVER own AS is_key
    FROM cells WINDOW own AS (PARTITION BY table_name, column_name)
), pairs AS (
    SELECT a.table_name, a.column_name, a.is_key,
           b.table_name AS target_table, b.column_name AS target_column,
           count(*) / max(a.distinct_values) AS contained, count(*) / max(b.distinct_values) AS covered
    FROM profiled a JOIN profiled b USING (is_text, raw)
    WHERE b.is_key AND (a.table_name, a.column_name) <> (b.table_name, b.column_name)
    GROUP BY ALL)
SELECT table_name, column_name, is_key,
       row_number() OVER (PARTITION BY table_name, column_name
                          ORDER BY contained * covered DESC, target_table, target_column)::INT
           AS choice, target_table, target_column, contained, covered
FROM pairs WHERE contained >= 0.95
