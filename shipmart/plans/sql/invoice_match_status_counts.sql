SELECT invoice_match_status, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(order_quantity) AS BIGINT) AS units, CAST(sum(freight_cost_jpy) AS BIGINT) AS freight_jpy
FROM shipment_costs
GROUP BY invoice_match_status
