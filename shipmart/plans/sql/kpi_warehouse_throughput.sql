SELECT warehouse_id, CAST(goods_issue_at AS DATE) AS issue_date,
       CAST(count(*) AS BIGINT) AS shipments, CAST(sum(quantity_picked) AS BIGINT) AS units_issued
FROM fct_logistics_performance
WHERE goods_issue_at IS NOT NULL
GROUP BY 1, 2
