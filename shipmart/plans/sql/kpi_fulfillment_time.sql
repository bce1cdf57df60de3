SELECT CAST(count(*) AS BIGINT) AS measured,
       CAST(sum(date_diff('day', order_date, CAST(goods_issue_at AS DATE))) AS DOUBLE) / nullif(count(*), 0) AS avg_fulfillment_days
FROM fct_logistics_performance
WHERE order_date IS NOT NULL AND goods_issue_at IS NOT NULL
