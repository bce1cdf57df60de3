SELECT CAST(count(on_time_delivery_flag) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE on_time_delivery_flag) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE on_time_delivery_flag) AS DOUBLE) / nullif(count(on_time_delivery_flag), 0) AS on_time_delivery_rate
FROM fct_logistics_performance
