SELECT age_bucket, CAST(count(*) AS BIGINT) AS backlog_orders, CAST(sum(order_quantity) AS BIGINT) AS backlog_units
FROM (
    SELECT order_quantity,
           CASE WHEN order_date IS NULL THEN 'unknown'
                WHEN date_diff('day', order_date, (SELECT max(order_date) FROM fct_logistics_performance)) <= 7 THEN '0-7'
                WHEN date_diff('day', order_date, (SELECT max(order_date) FROM fct_logistics_performance)) <= 14 THEN '8-14'
                WHEN date_diff('day', order_date, (SELECT max(order_date) FROM fct_logistics_performance)) <= 30 THEN '15-30'
                ELSE '31+' END AS age_bucket
    FROM fct_logistics_performance
    WHERE invoice_match_status = 'not yet shipped'
)
GROUP BY age_bucket
