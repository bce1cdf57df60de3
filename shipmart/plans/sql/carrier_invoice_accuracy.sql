SELECT carrier_id,
       CAST(count(*) AS BIGINT) AS compared,
       CAST(count(*) FILTER (WHERE freight_cost_jpy = total_invoiced_amount_jpy) AS BIGINT) AS billed_exactly,
       CAST(count(*) FILTER (WHERE freight_cost_jpy = total_invoiced_amount_jpy) AS DOUBLE) / count(*) AS exact_billing_rate,
       CAST(sum(total_invoiced_amount_jpy - freight_cost_jpy) AS BIGINT) AS difference_jpy
FROM fct_logistics_performance
WHERE invoice_match_status = 'matched' AND freight_cost_jpy IS NOT NULL AND total_invoiced_amount_jpy IS NOT NULL
GROUP BY carrier_id
