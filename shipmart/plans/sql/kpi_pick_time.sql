SELECT CAST(count(pick_time_hours) AS BIGINT) AS measured,
       CAST(sum(CAST(round(pick_time_hours * 10) AS BIGINT)) AS DOUBLE) / nullif(count(pick_time_hours) * 10, 0) AS avg_pick_time_hours
FROM fct_logistics_performance
