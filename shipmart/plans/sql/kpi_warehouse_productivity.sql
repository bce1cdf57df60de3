SELECT warehouse_id,
       CAST(count(*) AS BIGINT) AS measured,
       CAST(sum(quantity_picked) AS BIGINT) AS units_picked,
       CAST(sum(date_diff('second', pick_start_at, pick_confirm_at)) AS DOUBLE) / 3600 AS pick_hours,
       CAST(sum(quantity_picked) * 3600 AS DOUBLE) / nullif(sum(date_diff('second', pick_start_at, pick_confirm_at)), 0) AS units_per_pick_hour
FROM fct_logistics_performance
WHERE quantity_picked IS NOT NULL AND pick_start_at IS NOT NULL AND pick_confirm_at IS NOT NULL
GROUP BY warehouse_id
