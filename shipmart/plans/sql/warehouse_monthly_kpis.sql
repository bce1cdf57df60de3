SELECT warehouse_id,
       CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(*) FILTER (WHERE on_time_delivery_flag) AS DOUBLE) / nullif(count(on_time_delivery_flag), 0) AS on_time_delivery_rate,
       CAST(count(*) FILTER (WHERE order_accuracy_flag) AS DOUBLE) / nullif(count(order_accuracy_flag), 0) AS order_accuracy_rate,
       CAST(sum(CAST(round(pick_time_hours * 10) AS BIGINT)) AS DOUBLE) / nullif(count(pick_time_hours) * 10, 0) AS avg_pick_time_hours,
       CAST(sum(CAST(round(pack_time_hours * 10) AS BIGINT)) AS DOUBLE) / nullif(count(pack_time_hours) * 10, 0) AS avg_pack_time_hours,
       CAST(sum(CAST(round(warehouse_processing_hours * 10) AS BIGINT)) AS DOUBLE) / nullif(count(warehouse_processing_hours) * 10, 0) AS avg_warehouse_processing_hours,
       CAST(count(*) FILTER (WHERE invoice_match_status = 'not yet shipped') AS BIGINT) AS backlog_orders
FROM fct_logistics_performance
GROUP BY 1, 2
