SELECT CAST(count(*) AS BIGINT) AS backlog_orders,
       CAST(sum(order_quantity) AS BIGINT) AS backlog_units
FROM fct_logistics_performance
WHERE invoice_match_status = 'not yet shipped'
