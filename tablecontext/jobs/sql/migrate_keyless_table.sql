WITH source_rows AS (
    SELECT 'lineitem' AS table_name, l_orderkey AS row_id, 0 AS second_key, 0 AS row_time,
           ['l_orderkey', 'l_partkey', 'l_suppkey', 'l_linenumber', 'l_quantity', 'l_extendedprice',
            'l_discount', 'l_tax', 'l_returnflag', 'l_linestatus', 'l_shipdate'] AS names,
           [l_orderkey, l_partkey, l_suppkey, l_linenumber]::VARCHAR[]
           || [{{double_text}} FOR x IN [l_quantity, l_extendedprice, l_discount, l_tax]]
           || [l_returnflag, l_linestatus] || [{{time_text}} FOR t IN [l_shipdate]] AS raws
    FROM lineitem
), plans AS (
    SELECT 'lineitem' AS table_name, 'knowledge' AS layer, NULL::VARCHAR AS time_column,
           []::VARCHAR[] AS primary_key, 'Spark' AS source_system, 'table' AS kind,
           [{'names': ['l_orderkey'], 'target': 'orders'}, {'names': ['l_partkey'], 'target': 'part'},
            {'names': ['l_suppkey'], 'target': 'supplier'}] AS links
), lines AS ({{lines}})
SELECT id, doc_index, filename, row_from, row_to, row_count, text FROM ({{packed_documents}})
