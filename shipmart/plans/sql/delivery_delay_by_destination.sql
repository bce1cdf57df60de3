SELECT destination_city, standard_carrier_code AS carrier_id, CAST(count(*) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (actual_delivery_date <= requested_delivery_date) AS BIGINT) AS on_time,
       count(*) FILTER (actual_delivery_date <= requested_delivery_date) / count(*) AS on_time_delivery_rate,
       avg(date_diff('day', requested_delivery_date, actual_delivery_date)) AS avg_delay_days
FROM shipment_costs
LEFT JOIN carrier_mapping ON carrier_raw = raw_carrier_name
LEFT JOIN warehouse_mapping ON plant_code = raw_warehouse_code
WHERE actual_delivery_date IS NOT NULL
GROUP BY destination_city, standard_carrier_code
