SELECT CAST(sum(freight_cost_jpy) AS BIGINT) AS total_freight_jpy,
       CAST(count(DISTINCT sales_order_id) AS BIGINT) AS orders_with_freight,
       CAST(sum(freight_cost_jpy) AS DOUBLE) / nullif(count(DISTINCT sales_order_id), 0) AS shipping_cost_per_order
FROM fct_logistics_performance
WHERE freight_cost_jpy IS NOT NULL
