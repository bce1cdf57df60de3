SELECT shipment_id, sales_order_id, warehouse_id, carrier_id, shipment_status, requested_delivery_date,
       CAST(date_diff('day', requested_delivery_date, as_of) AS INTEGER) AS days_overdue,
       CASE WHEN ship_date IS NOT NULL THEN 'ship_date'
            WHEN goods_issue_at IS NOT NULL THEN 'goods_issue_at'
            WHEN pack_confirm_at IS NOT NULL THEN 'pack_confirm_at'
            WHEN pack_start_at IS NOT NULL THEN 'pack_start_at'
            WHEN pick_confirm_at IS NOT NULL THEN 'pick_confirm_at'
            WHEN pick_start_at IS NOT NULL THEN 'pick_start_at' END AS last_step
FROM fct_logistics_performance
CROSS JOIN (SELECT max(order_date) AS as_of FROM fct_logistics_performance)
WHERE actual_delivery_date IS NULL AND shipment_status IS DISTINCT FROM 'Delivered' AND NOT invoice_match_flag
  AND requested_delivery_date < as_of
