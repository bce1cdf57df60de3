, numbered AS (
    SELECT *, row_number() OVER () AS id FROM shipment_costs
    WHERE order_created_date IS NOT NULL AND (invoice_count IS NULL OR first_invoice_date IS NOT NULL)
),
moments AS (
    SELECT DISTINCT id, greatest(day, order_created_date) AS day
    FROM (SELECT id, order_created_date, unnest([order_created_date, ship_date, actual_delivery_date, first_invoice_date]) AS day FROM numbered)
    WHERE day IS NOT NULL
),
statuses AS (
    SELECT id, m.day, sales_document_id, shipment_ref_standardized,
           CASE WHEN first_invoice_date <= m.day THEN 'matched'
                WHEN actual_delivery_date <= m.day THEN 'delivered, awaiting invoice'
                WHEN ship_date <= m.day THEN 'shipped, awaiting invoice'
                ELSE 'not yet shipped' END AS status
    FROM moments m JOIN numbered USING (id)
),
runs AS (
    SELECT * FROM statuses
    QUALIFY lag(status) OVER (PARTITION BY id ORDER BY day) IS DISTINCT FROM status
)
SELECT sales_document_id, shipment_ref_standardized, status, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY id ORDER BY day) - 1 AS DATE) AS valid_to
FROM runs
