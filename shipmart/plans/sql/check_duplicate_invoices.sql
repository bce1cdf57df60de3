SELECT shipment_ref_standardized, invoice_amount_jpy,
       CAST(count(DISTINCT invoice_document_id) AS BIGINT) AS invoice_ids, CAST(count(*) AS BIGINT) AS postings
FROM stg_carrier_invoices
WHERE shipment_ref_standardized IS NOT NULL AND shipment_ref_standardized <> '' AND invoice_amount_jpy IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT invoice_document_id) >= 2
