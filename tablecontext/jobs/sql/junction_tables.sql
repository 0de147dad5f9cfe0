SELECT rel_id, coalesce(key_count, 0)::INT AS outgoing_keys,
       coalesce(len(names) > 1 AND key_count > 1 AND list_has_all(linked, names), false) AS junction,
       coalesce(loops, false) AS self_referencing
FROM ({{catalog_tables}})
LEFT JOIN ({{primary_keys}}) USING (rel_id)
LEFT JOIN (SELECT rel_id, count(*) AS key_count, flatten(list(own)) AS linked,
                  bool_or(rel_id = target_rel_id) AS loops
           FROM ({{foreign_keys}}) GROUP BY rel_id) USING (rel_id)
