SELECT shipment_id, sales_order_id, carrier_id, invoice_count, freight_cost_jpy, total_invoiced_amount_jpy,
       total_invoiced_amount_jpy - freight_cost_jpy AS difference_jpy,
       CASE WHEN freight_cost_jpy IS NULL THEN 'no tracked freight'
            WHEN total_invoiced_amount_jpy IS NULL THEN 'no invoiced amount'
            WHEN invoice_count > 1 THEN 'billed more than once'
            ELSE 'amount differs' END AS variance_kind
FROM fct_logistics_performance
WHERE invoice_match_status = 'matched'
  AND (freight_cost_jpy IS NULL OR total_invoiced_amount_jpy IS NULL OR freight_cost_jpy <> total_invoiced_amount_jpy)
