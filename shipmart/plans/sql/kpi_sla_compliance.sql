SELECT CAST(count(*) AS BIGINT) AS measured,
       CAST(count(*) FILTER (WHERE actual_delivery_date <= planned_delivery_date) AS BIGINT) AS within_sla,
       CAST(count(*) FILTER (WHERE actual_delivery_date <= planned_delivery_date) AS DOUBLE) / nullif(count(*), 0) AS sla_compliance_rate
FROM fct_logistics_performance
WHERE actual_delivery_date IS NOT NULL AND planned_delivery_date IS NOT NULL
