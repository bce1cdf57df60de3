SELECT carrier_id,
       CAST(count(*) AS BIGINT) AS shipments,
       CAST(count(*) FILTER (WHERE on_time_delivery_flag) AS DOUBLE) / nullif(count(on_time_delivery_flag), 0) AS on_time_delivery_rate,
       CAST(count(*) FILTER (WHERE delay_days > 0) AS BIGINT) AS late_shipments,
       CAST(sum(transit_days) AS DOUBLE) / nullif(count(transit_days), 0) AS avg_transit_days,
       CAST(sum(freight_cost_jpy) AS DOUBLE)
           / nullif(count(DISTINCT CASE WHEN freight_cost_jpy IS NOT NULL THEN sales_order_id END), 0) AS shipping_cost_per_order
FROM fct_logistics_performance
GROUP BY carrier_id
