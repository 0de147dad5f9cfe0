-- Primary and unique keys with their columns as a list.
SELECT constraint_id, rel_id, constraint_name, contype, list(column_name ORDER BY place) AS names
FROM (SELECT *, unnest(key_ordinals) AS ordinal, generate_subscripts(key_ordinals, 1) AS place
      FROM db_constraints WHERE contype IN ('p', 'u'))
JOIN db_columns USING (rel_id, ordinal)
SEMI JOIN ({{catalog_tables}}) USING (rel_id)
GROUP BY ALL
