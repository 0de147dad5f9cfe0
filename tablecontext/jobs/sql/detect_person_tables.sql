SELECT rel_id,
       lower(table_name) IN ('users', 'user', 'customers', 'customer', 'accounts', 'people',
                             'persons', 'members', 'profiles', 'contacts') AS by_name,
       coalesce(len(names) = 1 AND personal, false) AS by_column,
       by_name OR by_column AS person_like
FROM ({{catalog_tables}})
LEFT JOIN ({{primary_keys}}) USING (rel_id)
LEFT JOIN (SELECT DISTINCT rel_id, true AS personal FROM db_columns
           WHERE lower(column_name) IN ('email', 'email_address', 'username', 'full_name'))
    USING (rel_id)
