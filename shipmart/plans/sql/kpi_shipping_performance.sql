SELECT CAST(date_trunc('month', ship_date) AS DATE) AS ship_month,
       CAST(count(*) AS BIGINT) AS shipments,
       CAST(count(*) FILTER (WHERE shipment_status = 'Delivered') AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE shipment_status = 'In Transit') AS BIGINT) AS in_transit,
       CAST(count(*) FILTER (WHERE shipment_status = 'Delayed') AS BIGINT) AS delayed,
       CAST(count(*) FILTER (WHERE shipment_status = 'delayed - customs') AS BIGINT) AS delayed_customs,
       CAST(count(*) FILTER (WHERE shipment_status IS NULL OR shipment_status NOT IN ('Delivered', 'In Transit', 'Delayed', 'delayed - customs')) AS BIGINT) AS other_status,
       CAST(count(*) FILTER (WHERE on_time_delivery_flag) AS DOUBLE) / nullif(count(on_time_delivery_flag), 0) AS on_time_delivery_rate,
       CAST(count(*) FILTER (WHERE ship_date <= schedule_line_date) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE ship_date IS NOT NULL AND schedule_line_date IS NOT NULL), 0) AS on_time_dispatch_rate,
       CAST(sum(delay_days) AS DOUBLE) / nullif(count(delay_days), 0) AS avg_delay_days
FROM fct_logistics_performance
GROUP BY 1
