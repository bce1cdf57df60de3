SELECT CAST(count(total_lead_time_days) AS BIGINT) AS measured,
       CAST(sum(total_lead_time_days) AS DOUBLE) / nullif(count(total_lead_time_days), 0) AS avg_total_lead_time_days
FROM fct_logistics_performance
