SELECT CAST(count(order_accuracy_flag) AS BIGINT) AS picked,
       CAST(count(*) FILTER (WHERE order_accuracy_flag) AS BIGINT) AS accurate,
       CAST(count(*) FILTER (WHERE order_accuracy_flag) AS DOUBLE) / nullif(count(order_accuracy_flag), 0) AS order_accuracy_rate
FROM fct_logistics_performance
