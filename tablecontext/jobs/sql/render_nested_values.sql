SELECT row_id AS id, texts['keywords'] AS keywords_text, texts['specs'] AS specs_text,
       texts['embedding'] AS embedding_text
FROM (SELECT row_id, map(names, {{cleaned_texts}}) AS texts FROM ({{product_rows}}))
