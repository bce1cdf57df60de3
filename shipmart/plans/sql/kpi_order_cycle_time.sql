SELECT CAST(count(*) AS BIGINT) AS measured,
       CAST(sum(date_diff('day', order_date, ship_date)) AS DOUBLE) / nullif(count(*), 0) AS avg_order_cycle_days
FROM fct_logistics_performance
WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
