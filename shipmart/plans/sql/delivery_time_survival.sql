, ages AS (
    SELECT carrier_id, actual_delivery_date IS NOT NULL AS is_delivered,
           CASE WHEN actual_delivery_date IS NOT NULL THEN transit_days
                ELSE date_diff('day', ship_date, (SELECT max(ship_date) FROM fct_logistics_performance)) END AS days
    FROM fct_logistics_performance
    WHERE ship_date IS NOT NULL
      AND (actual_delivery_date IS NOT NULL OR (shipment_status IS DISTINCT FROM 'Delivered' AND NOT invoice_match_flag))
),
risks AS (
    SELECT d.carrier_id, d.days, d.delivered,
           (SELECT count(*) FROM ages a WHERE a.carrier_id IS NOT DISTINCT FROM d.carrier_id AND a.days >= d.days) AS at_risk
    FROM (SELECT carrier_id, days, count(*) AS delivered FROM ages WHERE is_delivered AND days >= 0 GROUP BY ALL) d
)
SELECT carrier_id, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, CAST(delivered AS BIGINT) AS delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY carrier_id ORDER BY days) AS still_open
FROM risks
