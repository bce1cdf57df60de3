SELECT 'carrier' AS kind, carrier_raw AS raw_value, CAST(count(*) AS BIGINT) AS n_rows
FROM stg_shipments s
WHERE carrier_raw IS NOT NULL AND NOT EXISTS (SELECT 1 FROM carrier_mapping m WHERE m.raw_carrier_name = s.carrier_raw)
GROUP BY carrier_raw
UNION ALL
SELECT 'plant', plant_code, CAST(count(*) AS BIGINT)
FROM stg_sales_orders o
WHERE plant_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouse_mapping m WHERE m.raw_warehouse_code = o.plant_code)
GROUP BY plant_code
