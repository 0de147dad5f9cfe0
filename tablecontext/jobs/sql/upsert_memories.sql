WITH present AS ({{current_customers}}),
people AS (FROM present UNION ALL BY NAME FROM customers ANTI JOIN present USING (id))
SELECT m.id, collection, revision_id, text FROM ({{memories}}) m JOIN people ON people.id = row_id
