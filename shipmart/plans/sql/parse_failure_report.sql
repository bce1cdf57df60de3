SELECT table_name, column_name, raw_value, CAST(count(*) AS BIGINT) AS n_rows FROM (
    SELECT 'raw_sales_orders' AS table_name, 'erdat' AS column_name, erdat AS raw_value FROM raw_sales_orders, params p
      WHERE erdat IS NOT NULL AND NOT (regexp_full_match(trim(erdat, p.ws), '\d{1,2}\.\d{1,2}\.\d{4}')
            AND (CASE WHEN year(try_strptime(trim(erdat, p.ws), '%d.%m.%Y')) >= 1 THEN try_strptime(trim(erdat, p.ws), '%d.%m.%Y') END) IS NOT NULL)
    UNION ALL SELECT 'raw_sales_orders', 'vdatu', vdatu FROM raw_sales_orders, params p
      WHERE vdatu IS NOT NULL AND NOT (regexp_full_match(trim(vdatu, p.ws), '\d{1,2}\.\d{1,2}\.\d{4}')
            AND (CASE WHEN year(try_strptime(trim(vdatu, p.ws), '%d.%m.%Y')) >= 1 THEN try_strptime(trim(vdatu, p.ws), '%d.%m.%Y') END) IS NOT NULL)
    UNION ALL SELECT 'raw_sales_orders', 'edatu', edatu FROM raw_sales_orders, params p
      WHERE edatu IS NOT NULL AND NOT (regexp_full_match(trim(edatu, p.ws), '\d{1,2}\.\d{1,2}\.\d{4}')
            AND (CASE WHEN year(try_strptime(trim(edatu, p.ws), '%d.%m.%Y')) >= 1 THEN try_strptime(trim(edatu, p.ws), '%d.%m.%Y') END) IS NOT NULL)
    UNION ALL SELECT 'raw_sales_orders', 'kwmeng', kwmeng FROM raw_sales_orders, params p
      WHERE kwmeng IS NOT NULL AND TRY_CAST(TRY_CAST(trim(kwmeng, p.ws) AS DECIMAL(38,0)) AS BIGINT) IS NULL
    UNION ALL SELECT 'raw_warehouse_events', 'confirm_ts', confirm_ts FROM raw_warehouse_events, params p
      WHERE confirm_ts IS NOT NULL AND NOT (
            regexp_full_match(trim(confirm_ts, p.ws), '\d{1,2}\.\d{1,2}\.\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
            AND (CASE WHEN year(try_strptime(trim(confirm_ts, p.ws), '%d.%m.%Y %H:%M:%S')) >= 1 THEN try_strptime(trim(confirm_ts, p.ws), '%d.%m.%Y %H:%M:%S') END) IS NOT NULL)
    UNION ALL SELECT 'raw_warehouse_events', 'menge_conf', menge_conf FROM raw_warehouse_events, params p
      WHERE menge_conf IS NOT NULL AND TRY_CAST(TRY_CAST(trim(menge_conf, p.ws) AS DECIMAL(38,0)) AS BIGINT) IS NULL
    UNION ALL SELECT 'raw_transport_tracking', 'ship_date', raw FROM (
        SELECT ship_date AS raw, COALESCE(
            CASE WHEN regexp_full_match(ship_date, '\d{1,2}/\d{1,2}/\d{4}') THEN (CASE WHEN year(try_strptime(ship_date, '%m/%d/%Y')) >= 1 THEN try_strptime(ship_date, '%m/%d/%Y') END) END,
            CASE WHEN regexp_full_match(ship_date, '\d{4}/\d{1,2}/\d{1,2}') THEN (CASE WHEN year(try_strptime(ship_date, '%Y/%m/%d')) >= 1 THEN try_strptime(ship_date, '%Y/%m/%d') END) END,
            CASE WHEN TRY_CAST(TRY_CAST(trim(ship_date, p.ws) AS DECIMAL(38,0)) AS BIGINT) BETWEEN 1 AND 2958465 THEN TIMESTAMP '2000-01-01' END
        ) AS parsed FROM raw_transport_tracking, params p) WHERE raw IS NOT NULL AND parsed IS NULL
    UNION ALL SELECT 'raw_transport_tracking', 'planned_delivery_date', raw FROM (
        SELECT planned_delivery_date AS raw, COALESCE(
            CASE WHEN regexp_full_match(planned_delivery_date, '\d{1,2}/\d{1,2}/\d{4}') THEN (CASE WHEN year(try_strptime(planned_delivery_date, '%m/%d/%Y')) >= 1 THEN try_strptime(planned_delivery_date, '%m/%d/%Y') END) END,
            CASE WHEN regexp_full_match(planned_delivery_date, '\d{4}/\d{1,2}/\d{1,2}') THEN (CASE WHEN year(try_strptime(planned_delivery_date, '%Y/%m/%d')) >= 1 THEN try_strptime(planned_delivery_date, '%Y/%m/%d') END) END,
            CASE WHEN TRY_CAST(TRY_CAST(trim(planned_delivery_date, p.ws) AS DECIMAL(38,0)) AS BIGINT) BETWEEN 1 AND 2958465 THEN TIMESTAMP '2000-01-01' END
        ) AS parsed FROM raw_transport_tracking, params p) WHERE raw IS NOT NULL AND parsed IS NULL
    UNION ALL SELECT 'raw_transport_tracking', 'actual_delivery_date', raw FROM (
        SELECT actual_delivery_date AS raw, COALESCE(
            CASE WHEN regexp_full_match(actual_delivery_date, '\d{1,2}/\d{1,2}/\d{4}') THEN (CASE WHEN year(try_strptime(actual_delivery_date, '%m/%d/%Y')) >= 1 THEN try_strptime(actual_delivery_date, '%m/%d/%Y') END) END,
            CASE WHEN regexp_full_match(actual_delivery_date, '\d{4}/\d{1,2}/\d{1,2}') THEN (CASE WHEN year(try_strptime(actual_delivery_date, '%Y/%m/%d')) >= 1 THEN try_strptime(actual_delivery_date, '%Y/%m/%d') END) END,
            CASE WHEN TRY_CAST(TRY_CAST(trim(actual_delivery_date, p.ws) AS DECIMAL(38,0)) AS BIGINT) BETWEEN 1 AND 2958465 THEN TIMESTAMP '2000-01-01' END
        ) AS parsed FROM raw_transport_tracking, params p) WHERE raw IS NOT NULL AND parsed IS NULL
    UNION ALL SELECT 'raw_transport_tracking', 'freight_cost_jpy', freight_cost_jpy FROM raw_transport_tracking, params p
      WHERE freight_cost_jpy IS NOT NULL
        AND TRY_CAST(TRY_CAST(trim(regexp_replace(freight_cost_jpy, '[¥,]', '', 'g'), p.ws) AS DECIMAL(38,0)) AS BIGINT) IS NULL
    UNION ALL SELECT 'raw_carrier_invoices', 'budat', budat FROM raw_carrier_invoices, params p
      WHERE budat IS NOT NULL AND NOT (regexp_full_match(trim(budat, p.ws), '\d{1,2}\.\d{1,2}\.\d{4}')
            AND (CASE WHEN year(try_strptime(trim(budat, p.ws), '%d.%m.%Y')) >= 1 THEN try_strptime(trim(budat, p.ws), '%d.%m.%Y') END) IS NOT NULL)
    UNION ALL SELECT 'raw_carrier_invoices', 'rechnungsdatum', rechnungsdatum FROM raw_carrier_invoices, params p
      WHERE rechnungsdatum IS NOT NULL AND NOT (regexp_full_match(trim(rechnungsdatum, p.ws), '\d{1,2}\.\d{1,2}\.\d{4}')
            AND (CASE WHEN year(try_strptime(trim(rechnungsdatum, p.ws), '%d.%m.%Y')) >= 1 THEN try_strptime(trim(rechnungsdatum, p.ws), '%d.%m.%Y') END) IS NOT NULL)
    UNION ALL SELECT 'raw_carrier_invoices', 'wrbtr', wrbtr FROM raw_carrier_invoices, params p
      WHERE wrbtr IS NOT NULL AND TRY_CAST(TRY_CAST(trim(wrbtr, p.ws) AS DECIMAL(38,0)) AS BIGINT) IS NULL
)
GROUP BY 1, 2, 3
