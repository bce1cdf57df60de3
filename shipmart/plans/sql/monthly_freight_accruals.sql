SELECT carrier_id, month, CAST(sum(accrued) AS BIGINT) AS accrued_jpy, CAST(sum(released) AS BIGINT) AS released_jpy,
       CAST(sum(sum(accrued - released)) OVER w AS BIGINT) AS balance_jpy,
       CAST(sum(sum(shipments)) OVER w AS BIGINT) AS open_shipments
FROM (
    SELECT standard_carrier_code AS carrier_id,
           CAST(date_trunc('month', CASE WHEN step = 1 THEN actual_delivery_date
                                         ELSE greatest(actual_delivery_date, first_invoice_date) END) AS DATE) AS month,
           CASE WHEN step = 1 THEN freight_cost_jpy ELSE 0 END AS accrued,
           CASE WHEN step = -1 THEN freight_cost_jpy ELSE 0 END AS released, step AS shipments
    FROM shipment_costs
    LEFT JOIN carrier_mapping ON carrier_raw = raw_carrier_name
    LEFT JOIN warehouse_mapping ON plant_code = raw_warehouse_code
    CROSS JOIN (VALUES (1), (-1)) steps (step)
    WHERE actual_delivery_date IS NOT NULL AND freight_cost_jpy IS NOT NULL
      AND (invoice_count IS NULL OR first_invoice_date IS NOT NULL) AND (step = 1 OR invoice_count IS NOT NULL)
)
GROUP BY carrier_id, month
WINDOW w AS (PARTITION BY carrier_id ORDER BY month)
