SELECT warehouse_id, carrier_id,
       CASE WHEN ship_date IS NULL OR schedule_line_date IS NULL OR planned_delivery_date IS NULL THEN 'unknown'
            WHEN ship_date > schedule_line_date AND actual_delivery_date > planned_delivery_date THEN 'both'
            WHEN ship_date > schedule_line_date THEN 'dispatch'
            WHEN actual_delivery_date > planned_delivery_date THEN 'transit'
            ELSE 'neither' END AS cause,
       CAST(count(*) AS BIGINT) AS late_shipments, CAST(sum(delay_days) AS BIGINT) AS total_delay_days
FROM fct_logistics_performance
WHERE delay_days > 0
GROUP BY ALL
