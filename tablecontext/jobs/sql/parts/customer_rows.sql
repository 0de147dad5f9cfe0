-- The relation `people`, which has the columns of customers, as source rows.
SELECT 'customers' AS table_name, id AS row_id, 0 AS second_key, epoch_us(created_at) AS row_time,
       ['id', 'email', 'full_name', 'country', 'created_at', 'born_on', 'newsletter', 'notes',
        'referred_by'] AS names,
       [id::VARCHAR, email, full_name, country]
       || [{{time_text}} FOR t IN [created_at]] || [{{time_text}} FOR t IN [born_on]]
       || [newsletter::VARCHAR, notes, referred_by::VARCHAR] AS raws
FROM people
