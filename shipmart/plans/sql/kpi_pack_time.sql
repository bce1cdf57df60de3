SELECT CAST(count(pack_time_hours) AS BIGINT) AS measured,
       CAST(sum(CAST(round(pack_time_hours * 10) AS BIGINT)) AS DOUBLE) / nullif(count(pack_time_hours) * 10, 0) AS avg_pack_time_hours
FROM fct_logistics_performance
