SELECT CAST(count(*) FILTER (WHERE delay_days > 0) AS BIGINT) AS late_shipments
FROM fct_logistics_performance
