SELECT s.sales_document_id, CAST(count(*) AS BIGINT) AS tracking_rows,
       CAST(count(DISTINCT s.shipment_ref_standardized) AS BIGINT) AS distinct_refs,
       CAST(sum(s.freight_cost_jpy) AS BIGINT) AS freight_total_jpy
FROM stg_shipments s
WHERE s.sales_document_id IN (SELECT sales_document_id FROM stg_sales_orders WHERE sales_document_id IS NOT NULL)
GROUP BY s.sales_document_id
HAVING count(*) >= 2
