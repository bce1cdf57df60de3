SELECT 'events' AS source, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT sales_document_id) AS BIGINT) AS orphan_keys
FROM stg_warehouse_events e
WHERE NOT EXISTS (SELECT 1 FROM stg_sales_orders o WHERE o.sales_document_id = e.sales_document_id)
UNION ALL
SELECT 'tracking', CAST(count(*) AS BIGINT), CAST(count(DISTINCT sales_document_id) AS BIGINT)
FROM stg_shipments s
WHERE NOT EXISTS (SELECT 1 FROM stg_sales_orders o WHERE o.sales_document_id = s.sales_document_id)
UNION ALL
SELECT 'invoices', CAST(count(*) AS BIGINT), CAST(count(DISTINCT shipment_ref_standardized) AS BIGINT)
FROM stg_carrier_invoices i
WHERE NOT EXISTS (SELECT 1 FROM orders_with_shipments r WHERE r.shipment_ref_standardized = i.shipment_ref_standardized)
