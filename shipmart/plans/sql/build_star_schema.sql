SELECT relation, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'stg_sales_orders' AS relation, (SELECT count(*) FROM stg_sales_orders) AS row_count
    UNION ALL SELECT 'stg_warehouse_events', (SELECT count(*) FROM stg_warehouse_events)
    UNION ALL SELECT 'stg_shipments', (SELECT count(*) FROM stg_shipments)
    UNION ALL SELECT 'stg_carrier_invoices', (SELECT count(*) FROM stg_carrier_invoices)
    UNION ALL SELECT 'shipment_milestones', (SELECT count(*) FROM shipment_milestones)
    UNION ALL SELECT 'orders_with_shipments', (SELECT count(*) FROM orders_with_shipments)
    UNION ALL SELECT 'shipment_costs', (SELECT count(*) FROM shipment_costs)
    UNION ALL SELECT 'fct_logistics_performance', (SELECT count(*) FROM fct_logistics_performance)
    UNION ALL SELECT 'dim_carrier', (SELECT count(*) FROM dim_carrier)
    UNION ALL SELECT 'dim_warehouse', (SELECT count(*) FROM dim_warehouse)
    UNION ALL SELECT 'dim_date', (SELECT count(*) FROM (
        SELECT unnest(generate_series(min(order_created_date),
               max(COALESCE(actual_delivery_date, planned_delivery_date, ship_date, order_created_date)), INTERVAL 1 DAY))
        FROM orders_with_shipments))
)
