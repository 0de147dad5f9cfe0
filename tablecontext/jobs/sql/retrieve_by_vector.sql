FROM ({{product_vector_ranking}}) WHERE hit_rank <= 5
