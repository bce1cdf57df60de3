SELECT
    CAST(count(*) AS BIGINT) AS fact_rows,
    CAST(count(*) FILTER (WHERE on_time_delivery_flag) AS DOUBLE) / nullif(count(on_time_delivery_flag), 0) AS on_time_delivery_rate,
    CAST(count(*) FILTER (WHERE ship_date <= schedule_line_date) AS DOUBLE)
        / nullif(count(*) FILTER (WHERE ship_date IS NOT NULL AND schedule_line_date IS NOT NULL), 0) AS on_time_dispatch_rate,
    CAST(count(*) FILTER (WHERE actual_delivery_date <= planned_delivery_date) AS DOUBLE)
        / nullif(count(*) FILTER (WHERE actual_delivery_date IS NOT NULL AND planned_delivery_date IS NOT NULL), 0) AS sla_compliance_rate,
    CAST(count(*) FILTER (WHERE delay_days > 0) AS BIGINT) AS late_shipments,
    CAST(sum(CAST(round(pick_time_hours * 10) AS BIGINT)) AS DOUBLE) / nullif(count(pick_time_hours) * 10, 0) AS avg_pick_time_hours,
    CAST(sum(CAST(round(pack_time_hours * 10) AS BIGINT)) AS DOUBLE) / nullif(count(pack_time_hours) * 10, 0) AS avg_pack_time_hours,
    CAST(sum(CAST(round(warehouse_processing_hours * 10) AS BIGINT)) AS DOUBLE) / nullif(count(warehouse_processing_hours) * 10, 0) AS avg_warehouse_processing_hours,
    CAST(count(*) FILTER (WHERE order_accuracy_flag) AS DOUBLE) / nullif(count(order_accuracy_flag), 0) AS order_accuracy_rate,
    CAST(sum(transit_days) AS DOUBLE) / nullif(count(transit_days), 0) AS avg_transit_days,
    CAST(sum(total_lead_time_days) AS DOUBLE) / nullif(count(total_lead_time_days), 0) AS avg_total_lead_time_days,
    CAST(sum(date_diff('day', order_date, ship_date)) AS DOUBLE) / nullif(count(date_diff('day', order_date, ship_date)), 0) AS avg_order_cycle_days,
    CAST(sum(date_diff('day', order_date, CAST(goods_issue_at AS DATE))) AS DOUBLE)
        / nullif(count(date_diff('day', order_date, CAST(goods_issue_at AS DATE))), 0) AS avg_fulfillment_days,
    CAST(count(*) FILTER (WHERE invoice_match_status = 'not yet shipped') AS BIGINT) AS backlog_orders,
    CAST(sum(order_quantity) FILTER (WHERE invoice_match_status = 'not yet shipped') AS BIGINT) AS backlog_units,
    CAST(sum(freight_cost_jpy) AS DOUBLE)
        / nullif(count(DISTINCT CASE WHEN freight_cost_jpy IS NOT NULL THEN sales_order_id END), 0) AS shipping_cost_per_order
FROM fct_logistics_performance
