SELECT id, if(source_layer = 'ontology', 1, 2) AS delivery_no, filename, collection, text,
       edge_count
FROM ({{context_corpus}})
