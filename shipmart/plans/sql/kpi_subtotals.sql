SELECT warehouse_id, carrier_id, order_month, grouping(warehouse_id) = 1 AS all_warehouses, grouping(carrier_id) = 1 AS all_carriers,
       grouping(order_month) = 1 AS all_months, CAST(count(*) AS BIGINT) AS shipments,
       CAST(count(*) FILTER (WHERE on_time_delivery_flag) AS DOUBLE) / nullif(count(on_time_delivery_flag), 0) AS on_time_delivery_rate,
       CAST(count(*) FILTER (WHERE delay_days > 0) AS BIGINT) AS late_shipments,
       CAST(sum(freight_cost_jpy) AS DOUBLE) / nullif(count(DISTINCT CASE WHEN freight_cost_jpy IS NOT NULL THEN sales_order_id END), 0) AS shipping_cost_per_order
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM fct_logistics_performance)
GROUP BY CUBE (warehouse_id, carrier_id, order_month)
