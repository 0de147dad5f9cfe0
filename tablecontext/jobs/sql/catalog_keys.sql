SELECT * EXCLUDE (names), array_to_string(names, ',') AS key_columns, len(names) > 1 AS composite
FROM ({{declared_keys}})
