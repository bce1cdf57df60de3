SELECT warehouse_id, day, CAST(sum(into_) AS BIGINT) AS orders_in, CAST(sum(out_) AS BIGINT) AS orders_out,
       CAST(sum(sum(into_ - out_)) OVER w AS BIGINT) AS backlog_orders,
       CAST(sum(sum(units)) OVER w AS BIGINT) AS backlog_units
FROM (
    SELECT warehouse_id, order_date AS day, 1 AS into_, 0 AS out_, COALESCE(order_quantity, 0) AS units
    FROM fct_logistics_performance
    WHERE order_date IS NOT NULL AND (ship_date IS NOT NULL OR invoice_match_status = 'not yet shipped')
    UNION ALL
    SELECT warehouse_id, greatest(order_date, ship_date), 0, 1, -COALESCE(order_quantity, 0)
    FROM fct_logistics_performance
    WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
)
GROUP BY warehouse_id, day
WINDOW w AS (PARTITION BY warehouse_id ORDER BY day)
