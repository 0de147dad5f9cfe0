WITH temporal AS (
    SELECT *, list_position(['occurred_at', 'happened_at', 'event_time', 'placed_at', 'created_at',
                             'inserted_at', 'recorded_at', 'updated_at'], lower(column_name)) AS merit
    FROM db_columns
    WHERE lower(data_type) IN ('timestamp', 'timestamptz', 'timestamp_ntz', 'date',
                               'timestamp with time zone', 'timestamp without time zone'))
SELECT rel_id, first(column_name ORDER BY merit NULLS LAST, ordinal) AS time_column,
       count(column_name)::INT AS temporal_columns
FROM ({{catalog_tables}}) LEFT JOIN temporal USING (rel_id) GROUP BY rel_id
