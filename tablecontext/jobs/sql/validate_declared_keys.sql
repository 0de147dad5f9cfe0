WITH source_rows AS ({{shop_rows}}),
rules AS (
    SELECT rel_id, if(contype = 'p', 'primary', 'unique') AS rule_kind, constraint_name AS rule_name,
           names AS own
    FROM ({{declared_keys}})
    UNION ALL BY NAME
    SELECT rel_id, 'foreign' AS rule_kind, constraint_name AS rule_name, own, theirs, target_name,
           same_schema
    FROM ({{foreign_keys}})
    UNION ALL BY NAME
    SELECT rel_id, 'required' AS rule_kind, column_name AS rule_name, [column_name] AS own
    FROM ({{catalog_columns}}) WHERE NOT nullable
), shop_rules AS (
    SELECT rules.*, table_name FROM rules JOIN db_relations USING (rel_id)
    WHERE schema_name = 'public'
), targets AS (
    SELECT DISTINCT r.table_name, rule_kind, rule_name, true AS found,
           [raws[list_position(names, n)] FOR n IN theirs] AS parts
    FROM shop_rules r JOIN source_rows t ON t.table_name = target_name
), checked AS (
    SELECT *, list_count(parts) = len(parts) AS complete,
           count(*) OVER (PARTITION BY table_name, rule_kind, rule_name, parts) > 1 AS repeated
    FROM (SELECT table_name, rule_kind, rule_name, same_schema,
                 [raws[list_position(names, n)] FOR n IN own] AS parts
          FROM shop_rules JOIN source_rows USING (table_name))
    LEFT JOIN targets USING (table_name, rule_kind, rule_name, parts))
SELECT table_name, rule_kind, rule_name, count(*) AS row_count,
       sum(CASE WHEN rule_kind = 'required' THEN NOT complete
                WHEN rule_kind = 'primary' THEN NOT complete OR repeated
                WHEN rule_kind = 'unique' THEN complete AND repeated
                WHEN same_schema THEN complete AND found IS NULL END::INT)::BIGINT AS violations
FROM checked GROUP BY table_name, rule_kind, rule_name
