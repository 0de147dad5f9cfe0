{{retrieve_top_k}}
