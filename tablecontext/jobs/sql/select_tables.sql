SELECT rel_id, schema_name || '.' || table_name AS qualified_name,
       CASE WHEN table_name = 'payments' THEN 'skipped'
            WHEN table_name IN ('invoices', 'invoice_lines', 'refunds') THEN 'selected'
            ELSE 'not allowed' END AS verdict
FROM ({{catalog_tables}})
