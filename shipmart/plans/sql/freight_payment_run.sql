, tested AS (
    SELECT i.*, CASE
        WHEN currency_code IS DISTINCT FROM 'JPY' THEN 'hold: currency'
        WHEN coalesce(i.shipment_ref_standardized, '') = '' OR i.shipment_ref_standardized NOT IN
             (SELECT shipment_ref_standardized FROM stg_shipments WHERE shipment_ref_standardized IS NOT NULL) THEN 'hold: no shipment'
        WHEN i.shipment_ref_standardized NOT IN (SELECT shipment_ref_standardized FROM stg_shipments
             WHERE shipment_ref_standardized IS NOT NULL AND actual_delivery_date IS NOT NULL) THEN 'hold: not delivered'
        WHEN invoice_amount_jpy IS NULL OR invoice_amount_jpy < 0 OR (i.shipment_ref_standardized, invoice_amount_jpy) NOT IN
             (SELECT (shipment_ref_standardized, freight_cost_jpy) FROM stg_shipments
              WHERE shipment_ref_standardized IS NOT NULL AND freight_cost_jpy IS NOT NULL AND actual_delivery_date IS NOT NULL) THEN 'hold: amount'
        END AS held
    FROM (SELECT DISTINCT * FROM stg_carrier_invoices) i
)
SELECT * EXCLUDE held, CASE
    WHEN held IS NOT NULL THEN held
    WHEN row_number() OVER (PARTITION BY shipment_ref_standardized, held ORDER BY posting_date NULLS LAST, invoice_document_id NULLS LAST,
                            vendor_id NULLS LAST, invoice_date NULLS LAST, invoice_amount_jpy NULLS LAST) = 1 THEN 'pay'
    ELSE 'hold: already paid' END AS decision
FROM tested
