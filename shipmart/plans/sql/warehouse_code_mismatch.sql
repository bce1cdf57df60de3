SELECT o.sales_document_id, o.plant_code,
       (SELECT min(standard_warehouse_id) FROM warehouse_mapping WHERE raw_warehouse_code = o.plant_code) AS plant_warehouse_id,
       n.standard_warehouse_id AS event_warehouse_id, CAST(count(*) AS BIGINT) AS misplaced_events,
       min(e.confirmed_at) AS first_event_at, max(e.confirmed_at) AS last_event_at
FROM stg_warehouse_events e
JOIN stg_sales_orders o ON e.sales_document_id = o.sales_document_id
JOIN warehouse_number_mapping n ON e.warehouse_code = n.warehouse_number
WHERE NOT EXISTS (SELECT 1 FROM warehouse_mapping w
                  WHERE w.raw_warehouse_code = o.plant_code AND w.standard_warehouse_id = n.standard_warehouse_id)
GROUP BY ALL
