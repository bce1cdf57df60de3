SELECT CAST(count(*) AS BIGINT) AS dispatched,
       CAST(count(*) FILTER (WHERE ship_date <= schedule_line_date) AS BIGINT) AS dispatched_on_time,
       CAST(count(*) FILTER (WHERE ship_date <= schedule_line_date) AS DOUBLE) / nullif(count(*), 0) AS on_time_dispatch_rate
FROM fct_logistics_performance
WHERE ship_date IS NOT NULL AND schedule_line_date IS NOT NULL
