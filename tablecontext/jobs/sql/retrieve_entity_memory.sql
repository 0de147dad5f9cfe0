SELECT question_id, collection, id AS memory_id, text, left(text, 140) AS snippet
FROM agent_questions LEFT JOIN ({{migrate_memory_table}}) USING (collection)
WHERE collection <> ''
