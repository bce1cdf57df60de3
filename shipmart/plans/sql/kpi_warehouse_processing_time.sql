SELECT CAST(count(warehouse_processing_hours) AS BIGINT) AS measured,
       CAST(sum(CAST(round(warehouse_processing_hours * 10) AS BIGINT)) AS DOUBLE) / nullif(count(warehouse_processing_hours) * 10, 0) AS avg_warehouse_processing_hours
FROM fct_logistics_performance
