SELECT table_name, column_name, test_name, CAST(value AS VARCHAR) AS value, CAST(n_records AS BIGINT) AS n_records FROM (
    SELECT 'fct_logistics_performance' AS table_name, 'shipment_id' AS column_name, 'unique' AS test_name,
           shipment_id AS value, count(*) AS n_records
    FROM fct_logistics_performance WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) > 1
    UNION ALL
    SELECT 'fct_logistics_performance', 'shipment_id', 'not_null', NULL, count(*)
    FROM fct_logistics_performance WHERE shipment_id IS NULL HAVING count(*) > 0
    UNION ALL
    SELECT 'fct_logistics_performance', 'sales_order_id', 'not_null', NULL, count(*)
    FROM fct_logistics_performance WHERE sales_order_id IS NULL HAVING count(*) > 0
    UNION ALL
    SELECT 'fct_logistics_performance', 'carrier_id', 'relationships', carrier_id, count(*)
    FROM fct_logistics_performance f WHERE carrier_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dim_carrier d WHERE d.carrier_id = f.carrier_id) GROUP BY carrier_id
    UNION ALL
    SELECT 'fct_logistics_performance', 'warehouse_id', 'relationships', warehouse_id, count(*)
    FROM fct_logistics_performance f WHERE warehouse_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM dim_warehouse d WHERE d.warehouse_id = f.warehouse_id) GROUP BY warehouse_id
    UNION ALL
    SELECT 'fct_logistics_performance', 'shipment_status', 'accepted_values', shipment_status, count(*)
    FROM fct_logistics_performance
    WHERE shipment_status NOT IN ('Delivered', 'In Transit', 'Delayed', 'delayed - customs') GROUP BY shipment_status
    UNION ALL
    SELECT 'dim_carrier', 'carrier_id', 'unique', carrier_id, count(*)
    FROM dim_carrier WHERE carrier_id IS NOT NULL GROUP BY carrier_id HAVING count(*) > 1
    UNION ALL
    SELECT 'dim_carrier', 'carrier_id', 'not_null', NULL, count(*)
    FROM dim_carrier WHERE carrier_id IS NULL HAVING count(*) > 0
    UNION ALL
    SELECT 'dim_warehouse', 'warehouse_id', 'unique', warehouse_id, count(*)
    FROM dim_warehouse WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id HAVING count(*) > 1
    UNION ALL
    SELECT 'dim_warehouse', 'warehouse_id', 'not_null', NULL, count(*)
    FROM dim_warehouse WHERE warehouse_id IS NULL HAVING count(*) > 0
)
