SELECT o.sales_document_id, o.requested_delivery_date,
       arg_max(e.process_type, e.place) AS last_step, max(e.confirmed_at) AS last_step_at
FROM stg_sales_orders o
LEFT JOIN (
    SELECT *, (confirmed_at, list_position(['PICK_START', 'PICK_CONFIRM', 'PACK_START', 'PACK_CONFIRM', 'LOAD', 'GOODS_ISSUE'], process_type)) AS place
    FROM stg_warehouse_events
    WHERE process_type IN ('PICK_START', 'PICK_CONFIRM', 'PACK_START', 'PACK_CONFIRM', 'LOAD', 'GOODS_ISSUE')
) e ON e.sales_document_id = o.sales_document_id AND e.confirmed_at < o.requested_delivery_date + INTERVAL 1 DAY
WHERE o.sales_document_id IS NOT NULL AND o.requested_delivery_date IS NOT NULL
GROUP BY o.sales_document_id, o.requested_delivery_date
