, sent AS (
    SELECT k.standard_carrier_code AS carrier_id, destination_city, ship_date, actual_delivery_date,
           actual_delivery_date IS NULL AND shipment_status IS DISTINCT FROM 'Delivered' AND invoice_match_status != 'matched' AS is_open
    FROM shipment_costs c
    JOIN carrier_mapping k ON c.carrier_raw = k.raw_carrier_name
    LEFT JOIN warehouse_mapping w ON c.plant_code = w.raw_warehouse_code
),
standstills AS (
    SELECT carrier_id, destination_city, day + 1 AS first_day, lead(day) OVER (PARTITION BY carrier_id, destination_city ORDER BY day) - 1 AS last_day
    FROM (SELECT DISTINCT carrier_id, destination_city, actual_delivery_date AS day FROM sent WHERE actual_delivery_date IS NOT NULL)
)
SELECT t.carrier_id, t.destination_city, t.first_day, t.last_day, CAST(count(*) AS BIGINT) AS exposed_shipments
FROM standstills t
JOIN sent s ON s.carrier_id = t.carrier_id AND s.destination_city IS NOT DISTINCT FROM t.destination_city
           AND s.ship_date <= t.last_day AND (s.is_open OR s.actual_delivery_date > t.last_day)
WHERE t.last_day - t.first_day >= 2
GROUP BY ALL
