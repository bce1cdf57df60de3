-- Model relations written in plain SQL (DuckDB dialect) over the raw tables and
-- lookups registered as views under their own names. Each query file is a SELECT
-- over these definitions; the pair is used to test the Spark jobs.
params AS (
    SELECT ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) AS ws
),
stg_sales_orders_typed AS (
    SELECT
        vbeln AS sales_document_id,
        CASE WHEN regexp_full_match(trim(erdat, p.ws), '\d{1,2}\.\d{1,2}\.\d{4}')
             THEN CAST((CASE WHEN year(try_strptime(trim(erdat, p.ws), '%d.%m.%Y')) >= 1 THEN try_strptime(trim(erdat, p.ws), '%d.%m.%Y') END) AS DATE) END AS order_created_date,
        kunnr AS customer_id,
        matnr AS material_id,
        TRY_CAST(TRY_CAST(trim(kwmeng, p.ws) AS DECIMAL(38,0)) AS BIGINT) AS order_quantity,
        werks AS plant_code,
        CASE WHEN regexp_full_match(trim(vdatu, p.ws), '\d{1,2}\.\d{1,2}\.\d{4}')
             THEN CAST((CASE WHEN year(try_strptime(trim(vdatu, p.ws), '%d.%m.%Y')) >= 1 THEN try_strptime(trim(vdatu, p.ws), '%d.%m.%Y') END) AS DATE) END AS requested_delivery_date,
        CASE WHEN regexp_full_match(trim(edatu, p.ws), '\d{1,2}\.\d{1,2}\.\d{4}')
             THEN CAST((CASE WHEN year(try_strptime(trim(edatu, p.ws), '%d.%m.%Y')) >= 1 THEN try_strptime(trim(edatu, p.ws), '%d.%m.%Y') END) AS DATE) END AS schedule_line_date,
        vsbed AS shipping_condition_code,
        lprio AS delivery_priority_code,
        auft_status AS order_status
    FROM raw_sales_orders, params p
),
stg_sales_orders AS (
    SELECT sales_document_id, order_created_date, customer_id, material_id, order_quantity, plant_code,
           requested_delivery_date, schedule_line_date, shipping_condition_code, delivery_priority_code,
           order_status
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sales_document_id
            ORDER BY order_created_date ASC NULLS LAST, customer_id ASC NULLS LAST,
                     material_id ASC NULLS LAST, order_quantity ASC NULLS LAST, plant_code ASC NULLS LAST,
                     requested_delivery_date ASC NULLS LAST, schedule_line_date ASC NULLS LAST,
                     shipping_condition_code ASC NULLS LAST, delivery_priority_code ASC NULLS LAST,
                     order_status ASC NULLS LAST) AS rn
        FROM stg_sales_orders_typed
    ) WHERE rn = 1
),
stg_warehouse_events AS (
    SELECT
        tanum AS warehouse_task_id,
        vbeln AS sales_document_id,
        lgnum AS warehouse_code,
        vorga AS process_type,
        CASE WHEN regexp_full_match(trim(confirm_ts, p.ws), '\d{1,2}\.\d{1,2}\.\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
             THEN CAST((CASE WHEN year(try_strptime(trim(confirm_ts, p.ws), '%d.%m.%Y %H:%M:%S')) >= 1 THEN try_strptime(trim(confirm_ts, p.ws), '%d.%m.%Y %H:%M:%S') END) AS TIMESTAMP) END AS confirmed_at,
        TRY_CAST(TRY_CAST(trim(menge_conf, p.ws) AS DECIMAL(38,0)) AS BIGINT) AS quantity_confirmed
    FROM raw_warehouse_events, params p
),
stg_shipments AS (
    SELECT
        regexp_replace(shipment_ref, '[^0-9]', '', 'g') AS shipment_ref_standardized,
        order_ref AS sales_document_id,
        carrier AS carrier_raw,
        COALESCE(
            CASE WHEN regexp_full_match(ship_date, '\d{1,2}/\d{1,2}/\d{4}')
                 THEN CAST((CASE WHEN year(try_strptime(ship_date, '%m/%d/%Y')) >= 1 THEN try_strptime(ship_date, '%m/%d/%Y') END) AS DATE) END,
            CASE WHEN regexp_full_match(ship_date, '\d{4}/\d{1,2}/\d{1,2}')
                 THEN CAST((CASE WHEN year(try_strptime(ship_date, '%Y/%m/%d')) >= 1 THEN try_strptime(ship_date, '%Y/%m/%d') END) AS DATE) END,
            CASE WHEN TRY_CAST(TRY_CAST(trim(ship_date, p.ws) AS DECIMAL(38,0)) AS BIGINT) BETWEEN 1 AND 2958465
                 THEN DATE '1899-12-30' + CAST(TRY_CAST(TRY_CAST(trim(ship_date, p.ws) AS DECIMAL(38,0)) AS BIGINT) AS INTEGER) END
        ) AS ship_date,
        COALESCE(
            CASE WHEN regexp_full_match(planned_delivery_date, '\d{1,2}/\d{1,2}/\d{4}')
                 THEN CAST((CASE WHEN year(try_strptime(planned_delivery_date, '%m/%d/%Y')) >= 1 THEN try_strptime(planned_delivery_date, '%m/%d/%Y') END) AS DATE) END,
            CASE WHEN regexp_full_match(planned_delivery_date, '\d{4}/\d{1,2}/\d{1,2}')
                 THEN CAST((CASE WHEN year(try_strptime(planned_delivery_date, '%Y/%m/%d')) >= 1 THEN try_strptime(planned_delivery_date, '%Y/%m/%d') END) AS DATE) END,
            CASE WHEN TRY_CAST(TRY_CAST(trim(planned_delivery_date, p.ws) AS DECIMAL(38,0)) AS BIGINT) BETWEEN 1 AND 2958465
                 THEN DATE '1899-12-30' + CAST(TRY_CAST(TRY_CAST(trim(planned_delivery_date, p.ws) AS DECIMAL(38,0)) AS BIGINT) AS INTEGER) END
        ) AS planned_delivery_date,
        COALESCE(
            CASE WHEN regexp_full_match(actual_delivery_date, '\d{1,2}/\d{1,2}/\d{4}')
                 THEN CAST((CASE WHEN year(try_strptime(actual_delivery_date, '%m/%d/%Y')) >= 1 THEN try_strptime(actual_delivery_date, '%m/%d/%Y') END) AS DATE) END,
            CASE WHEN regexp_full_match(actual_delivery_date, '\d{4}/\d{1,2}/\d{1,2}')
                 THEN CAST((CASE WHEN year(try_strptime(actual_delivery_date, '%Y/%m/%d')) >= 1 THEN try_strptime(actual_delivery_date, '%Y/%m/%d') END) AS DATE) END,
            CASE WHEN TRY_CAST(TRY_CAST(trim(actual_delivery_date, p.ws) AS DECIMAL(38,0)) AS BIGINT) BETWEEN 1 AND 2958465
                 THEN DATE '1899-12-30' + CAST(TRY_CAST(TRY_CAST(trim(actual_delivery_date, p.ws) AS DECIMAL(38,0)) AS BIGINT) AS INTEGER) END
        ) AS actual_delivery_date,
        TRY_CAST(TRY_CAST(trim(regexp_replace(freight_cost_jpy, '[¥,]', '', 'g'), p.ws) AS DECIMAL(38,0)) AS BIGINT)
            AS freight_cost_jpy,
        status AS shipment_status,
        destination_city,
        service_level AS service_level_raw,
        tracking_number
    FROM raw_transport_tracking, params p
),
stg_carrier_invoices AS (
    SELECT
        belnr AS invoice_document_id,
        lifnr AS vendor_id,
        regexp_replace(vbeln_ref, '[^0-9]', '', 'g') AS shipment_ref_standardized,
        CASE WHEN regexp_full_match(trim(budat, p.ws), '\d{1,2}\.\d{1,2}\.\d{4}')
             THEN CAST((CASE WHEN year(try_strptime(trim(budat, p.ws), '%d.%m.%Y')) >= 1 THEN try_strptime(trim(budat, p.ws), '%d.%m.%Y') END) AS DATE) END AS posting_date,
        CASE WHEN regexp_full_match(trim(rechnungsdatum, p.ws), '\d{1,2}\.\d{1,2}\.\d{4}')
             THEN CAST((CASE WHEN year(try_strptime(trim(rechnungsdatum, p.ws), '%d.%m.%Y')) >= 1 THEN try_strptime(trim(rechnungsdatum, p.ws), '%d.%m.%Y') END) AS DATE) END AS invoice_date,
        TRY_CAST(TRY_CAST(trim(wrbtr, p.ws) AS DECIMAL(38,0)) AS BIGINT) AS invoice_amount_jpy,
        waers AS currency_code
    FROM raw_carrier_invoices, params p
),
shipment_milestones AS (
    SELECT
        sales_document_id,
        max(warehouse_code) AS warehouse_code,
        max(CASE WHEN process_type = 'PICK_START' THEN confirmed_at END) AS pick_start_at,
        max(CASE WHEN process_type = 'PICK_CONFIRM' THEN confirmed_at END) AS pick_confirm_at,
        max(CASE WHEN process_type = 'PACK_START' THEN confirmed_at END) AS pack_start_at,
        max(CASE WHEN process_type = 'PACK_CONFIRM' THEN confirmed_at END) AS pack_confirm_at,
        max(CASE WHEN process_type = 'LOAD' THEN confirmed_at END) AS load_at,
        max(CASE WHEN process_type = 'GOODS_ISSUE' THEN confirmed_at END) AS goods_issue_at,
        max(CASE WHEN process_type = 'PICK_CONFIRM' THEN quantity_confirmed END) AS quantity_picked
    FROM stg_warehouse_events
    GROUP BY sales_document_id
),
invoice_totals AS (
    SELECT
        shipment_ref_standardized,
        CAST(count(*) AS BIGINT) AS invoice_count,
        CAST(sum(invoice_amount_jpy) AS BIGINT) AS total_invoiced_amount_jpy,
        min(invoice_date) AS first_invoice_date
    FROM stg_carrier_invoices
    GROUP BY shipment_ref_standardized
),
orders_with_shipments AS (
    SELECT
        o.sales_document_id, o.plant_code, o.order_created_date, o.customer_id, o.material_id,
        o.order_quantity, o.requested_delivery_date, o.schedule_line_date, o.shipping_condition_code,
        o.delivery_priority_code, o.order_status,
        m.warehouse_code, m.pick_start_at, m.pick_confirm_at, m.pack_start_at, m.pack_confirm_at,
        m.load_at, m.goods_issue_at, m.quantity_picked,
        s.shipment_ref_standardized, s.carrier_raw, s.ship_date, s.planned_delivery_date,
        s.actual_delivery_date, s.freight_cost_jpy, s.shipment_status, s.destination_city
    FROM stg_sales_orders o
    LEFT JOIN shipment_milestones m ON o.sales_document_id = m.sales_document_id
    LEFT JOIN stg_shipments s ON o.sales_document_id = s.sales_document_id
),
shipment_costs AS (
    SELECT
        r.*,
        t.invoice_count, t.total_invoiced_amount_jpy, t.first_invoice_date,
        CASE WHEN t.invoice_count IS NOT NULL THEN 'matched'
             WHEN r.actual_delivery_date IS NOT NULL THEN 'delivered, awaiting invoice'
             WHEN r.ship_date IS NOT NULL THEN 'shipped, awaiting invoice'
             ELSE 'not yet shipped' END AS invoice_match_status
    FROM orders_with_shipments r
    LEFT JOIN invoice_totals t ON r.shipment_ref_standardized = t.shipment_ref_standardized
),
fact_base AS (
    SELECT
        COALESCE(c.shipment_ref_standardized, c.sales_document_id) AS shipment_id,
        c.sales_document_id AS sales_order_id,
        w.standard_warehouse_id AS warehouse_id,
        k.standard_carrier_code AS carrier_id,
        c.order_created_date AS order_date,
        c.requested_delivery_date, c.schedule_line_date,
        c.pick_start_at, c.pick_confirm_at, c.pack_start_at, c.pack_confirm_at, c.goods_issue_at,
        c.ship_date, c.planned_delivery_date, c.actual_delivery_date,
        c.order_quantity, c.quantity_picked, c.freight_cost_jpy, c.shipment_status,
        c.invoice_count, c.total_invoiced_amount_jpy, c.invoice_match_status,
        date_diff('second', c.pick_start_at, c.pick_confirm_at) AS pick_s,
        date_diff('second', c.pack_start_at, c.pack_confirm_at) AS pack_s,
        date_diff('second', c.pick_start_at, COALESCE(c.goods_issue_at, c.pack_confirm_at)) AS proc_s
    FROM shipment_costs c
    LEFT JOIN carrier_mapping k ON c.carrier_raw = k.raw_carrier_name
    LEFT JOIN warehouse_mapping w ON c.plant_code = w.raw_warehouse_code
),
fct_logistics_performance AS (
    SELECT
        shipment_id, sales_order_id, warehouse_id, carrier_id, order_date, requested_delivery_date,
        schedule_line_date, pick_start_at, pick_confirm_at, pack_start_at, pack_confirm_at, goods_issue_at,
        ship_date, planned_delivery_date, actual_delivery_date, order_quantity, quantity_picked,
        freight_cost_jpy, shipment_status, invoice_count, total_invoiced_amount_jpy, invoice_match_status,
        CAST(sign(pick_s) * ((abs(pick_s) + 180) // 360) AS DOUBLE) / 10 AS pick_time_hours,
        CAST(sign(pack_s) * ((abs(pack_s) + 180) // 360) AS DOUBLE) / 10 AS pack_time_hours,
        CAST(sign(proc_s) * ((abs(proc_s) + 180) // 360) AS DOUBLE) / 10 AS warehouse_processing_hours,
        CAST(date_diff('day', ship_date, actual_delivery_date) AS INTEGER) AS transit_days,
        CAST(date_diff('day', order_date, actual_delivery_date) AS INTEGER) AS total_lead_time_days,
        CAST(date_diff('day', requested_delivery_date, actual_delivery_date) AS INTEGER) AS delay_days,
        CASE WHEN actual_delivery_date IS NULL THEN NULL
             ELSE COALESCE(actual_delivery_date <= requested_delivery_date, false) END AS on_time_delivery_flag,
        CASE WHEN quantity_picked IS NULL THEN NULL
             ELSE COALESCE(quantity_picked = order_quantity, false) END AS order_accuracy_flag,
        COALESCE(invoice_match_status = 'matched', false) AS invoice_match_flag
    FROM fact_base
),
dim_carrier AS (
    SELECT DISTINCT standard_carrier_code AS carrier_id, standard_carrier_code AS carrier_name
    FROM carrier_mapping
),
dim_warehouse AS (
    SELECT standard_warehouse_id AS warehouse_id, warehouse_name, region_site_type
    FROM warehouse_mapping
)
