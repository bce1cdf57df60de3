SELECT shipment_id, sales_order_id, order_date, ship_date, actual_delivery_date
FROM fct_logistics_performance
WHERE COALESCE(order_date > ship_date, false) OR COALESCE(ship_date > actual_delivery_date, false)
   OR COALESCE(order_date > actual_delivery_date, false)
