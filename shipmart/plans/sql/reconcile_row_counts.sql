SELECT stage, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'raw:sap_sales_orders' AS stage, (SELECT count(*) FROM raw_sales_orders) AS row_count
    UNION ALL SELECT 'staging: stg_sap__sales_orders (deduped)', (SELECT count(*) FROM stg_sales_orders)
    UNION ALL SELECT 'staging: stg_ewm__warehouse_events (distinct shipments w/events)',
                     (SELECT count(DISTINCT sales_document_id) FROM stg_warehouse_events)
    UNION ALL SELECT 'staging: stg_transportation__shipments(shipped)', (SELECT count(*) FROM stg_shipments)
    UNION ALL SELECT 'staging: stg_finance__carrier_invoices (raw invoice postings)', (SELECT count(*) FROM stg_carrier_invoices)
    UNION ALL SELECT 'intermediate: int_shipment_costs (matched invoices)',
                     (SELECT count(*) FROM shipment_costs WHERE invoice_match_status = 'matched')
    UNION ALL SELECT 'marts: fct_logistics_performance(final grain)', (SELECT count(*) FROM fct_logistics_performance)
)
