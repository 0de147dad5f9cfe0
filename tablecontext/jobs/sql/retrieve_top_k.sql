WITH items AS ({{corpus_items}}), asked AS ({{general_questions}}) FROM ({{document_hits}})
