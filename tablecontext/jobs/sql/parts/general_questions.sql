SELECT *, 0 AS corpus FROM agent_questions WHERE coalesce(collection, '') = ''
