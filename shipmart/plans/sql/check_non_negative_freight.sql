SELECT shipment_id, sales_order_id, carrier_id, freight_cost_jpy
FROM fct_logistics_performance
WHERE freight_cost_jpy < 0
