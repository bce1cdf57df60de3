SELECT i.invoice_document_id, i.shipment_ref_standardized, i.currency_code, i.invoice_amount_jpy,
       EXISTS (SELECT 1 FROM orders_with_shipments r
               WHERE r.shipment_ref_standardized = i.shipment_ref_standardized) AS reaches_shipment
FROM stg_carrier_invoices i
WHERE i.currency_code IS NULL OR i.currency_code <> 'JPY'
