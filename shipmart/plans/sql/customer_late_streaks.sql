, days AS (
    SELECT customer_id, actual_delivery_date AS day, date_diff('day', requested_delivery_date, actual_delivery_date) AS delay
    FROM shipment_costs c
    LEFT JOIN carrier_mapping k ON c.carrier_raw = k.raw_carrier_name
    LEFT JOIN warehouse_mapping w ON c.plant_code = w.raw_warehouse_code
    WHERE customer_id IS NOT NULL AND delay IS NOT NULL
),
punctual AS (
    SELECT customer_id, max(day) AS day FROM (SELECT customer_id, day FROM days GROUP BY ALL HAVING max(delay) <= 0) GROUP BY ALL
)
SELECT d.customer_id, min(d.day) AS late_since, CAST(count(DISTINCT d.day) AS BIGINT) AS late_days,
       CAST(count(*) AS BIGINT) AS late_deliveries, CAST(sum(delay) AS BIGINT) AS total_delay_days
FROM days d LEFT JOIN punctual p USING (customer_id)
WHERE delay > 0 AND (p.day IS NULL OR d.day > p.day)
GROUP BY d.customer_id
HAVING count(DISTINCT d.day) >= 2
