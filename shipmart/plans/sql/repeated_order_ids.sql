SELECT vbeln AS sales_document_id,
       CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(DISTINCT (vbeln, erdat, kunnr, matnr, kwmeng, werks, vdatu, edatu, vsbed, lprio, auft_status)) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT CASE WHEN regexp_full_match(trim(erdat, p.ws), '\d{1,2}\.\d{1,2}\.\d{4}')
                                THEN CAST((CASE WHEN year(try_strptime(trim(erdat, p.ws), '%d.%m.%Y')) >= 1 THEN try_strptime(trim(erdat, p.ws), '%d.%m.%Y') END) AS DATE) END) AS BIGINT) AS distinct_order_dates
FROM raw_sales_orders, params p
GROUP BY vbeln
HAVING count(*) >= 2
