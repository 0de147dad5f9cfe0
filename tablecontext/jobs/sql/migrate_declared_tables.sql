WITH source_rows(table_name, row_id, second_key, row_time, names, raws) AS (
    SELECT 'region', r_regionkey, 0, NULL, ['r_regionkey', 'r_name'], [r_regionkey::VARCHAR, r_name]
    FROM region
    UNION ALL
    SELECT 'nation', n_nationkey, 0, NULL, ['n_nationkey', 'n_name', 'n_regionkey'],
           [n_nationkey::VARCHAR, n_name, n_regionkey::VARCHAR]
    FROM nation
    UNION ALL
    SELECT 'customer', c_custkey, 0, NULL,
           ['c_custkey', 'c_name', 'c_nationkey', 'c_acctbal', 'c_mktsegment'],
           [c_custkey::VARCHAR, c_name, c_nationkey::VARCHAR]
           || [{{double_text}} FOR x IN [c_acctbal]] || [c_mktsegment]
    FROM customer
    UNION ALL
    SELECT 'orders', o_orderkey, 0, epoch_us(o_orderdate),
           ['o_orderkey', 'o_custkey', 'o_orderstatus', 'o_totalprice', 'o_orderdate',
            'o_orderpriority'],
           [o_orderkey::VARCHAR, o_custkey::VARCHAR, o_orderstatus]
           || [{{double_text}} FOR x IN [o_totalprice]] || [{{time_text}} FOR t IN [o_orderdate]]
           || [o_orderpriority]
    FROM orders
    UNION ALL
    SELECT 'documents', doc_id, 0, NULL, ['doc_id', 'text', 'lang', 'source', 'n_chars'],
           [doc_id::VARCHAR, text, lang, source, n_chars::VARCHAR]
    FROM documents
), plans AS (
    SELECT *, 'Spark' AS source_system, 'table' AS kind FROM (VALUES
        ('nation', 'knowledge', NULL, ['n_nationkey'],
         [{'names': ['n_regionkey'], 'target': 'region'}]),
        ('customer', 'memory', NULL, ['c_custkey'], [{'names': ['c_nationkey'], 'target': 'nation'}]),
        ('orders', 'episode', 'o_orderdate', ['o_orderkey'],
         [{'names': ['o_custkey'], 'target': 'customer'}]),
        ('region', 'knowledge', NULL, ['r_regionkey'], []),
        ('documents', 'knowledge', NULL, ['doc_id'], [])
    ) declared(table_name, layer, time_column, primary_key, links)
), all_lines AS ({{lines}}),
lines AS (FROM all_lines WHERE layer <> 'memory')
SELECT id, table_name, layer AS source_layer, row_count, text FROM ({{packed_documents}})
UNION ALL
SELECT 'pg::public.customer::memory::' || record_key, table_name, layer, 1, line
FROM all_lines WHERE layer = 'memory'
