SELECT table_name, column_name, test_name, CAST(failures AS BIGINT) AS failures FROM (
    SELECT 1 AS ord, 'fct_logistics_performance' AS table_name, 'shipment_id' AS column_name, 'unique' AS test_name,
           (SELECT count(*) FROM (SELECT shipment_id FROM fct_logistics_performance WHERE shipment_id IS NOT NULL
                                  GROUP BY shipment_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 2, 'fct_logistics_performance', 'shipment_id', 'not_null',
           (SELECT count(*) FROM fct_logistics_performance WHERE shipment_id IS NULL)
    UNION ALL SELECT 3, 'fct_logistics_performance', 'sales_order_id', 'not_null',
           (SELECT count(*) FROM fct_logistics_performance WHERE sales_order_id IS NULL)
    UNION ALL SELECT 4, 'fct_logistics_performance', 'carrier_id', 'relationships',
           (SELECT count(*) FROM fct_logistics_performance f WHERE carrier_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM dim_carrier d WHERE d.carrier_id = f.carrier_id))
    UNION ALL SELECT 5, 'fct_logistics_performance', 'warehouse_id', 'relationships',
           (SELECT count(*) FROM fct_logistics_performance f WHERE warehouse_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM dim_warehouse d WHERE d.warehouse_id = f.warehouse_id))
    UNION ALL SELECT 6, 'fct_logistics_performance', 'shipment_status', 'accepted_values',
           (SELECT count(DISTINCT shipment_status) FROM fct_logistics_performance
             WHERE shipment_status NOT IN ('Delivered', 'In Transit', 'Delayed', 'delayed - customs'))
    UNION ALL SELECT 7, 'dim_carrier', 'carrier_id', 'unique',
           (SELECT count(*) FROM (SELECT carrier_id FROM dim_carrier WHERE carrier_id IS NOT NULL
                                  GROUP BY carrier_id HAVING count(*) > 1))
    UNION ALL SELECT 8, 'dim_carrier', 'carrier_id', 'not_null',
           (SELECT count(*) FROM dim_carrier WHERE carrier_id IS NULL)
    UNION ALL SELECT 9, 'dim_warehouse', 'warehouse_id', 'unique',
           (SELECT count(*) FROM (SELECT warehouse_id FROM dim_warehouse WHERE warehouse_id IS NOT NULL
                                  GROUP BY warehouse_id HAVING count(*) > 1))
    UNION ALL SELECT 10, 'dim_warehouse', 'warehouse_id', 'not_null',
           (SELECT count(*) FROM dim_warehouse WHERE warehouse_id IS NULL)
)
