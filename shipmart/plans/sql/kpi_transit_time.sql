SELECT CAST(count(transit_days) AS BIGINT) AS measured,
       CAST(sum(transit_days) AS DOUBLE) / nullif(count(transit_days), 0) AS avg_transit_days
FROM fct_logistics_performance
