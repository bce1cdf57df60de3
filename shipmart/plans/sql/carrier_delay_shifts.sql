, days AS (
    SELECT carrier_id, actual_delivery_date AS day, count(*) AS n, sum(delay_days)::HUGEINT AS total, sum(delay_days * delay_days)::HUGEINT AS squares
    FROM fct_logistics_performance
    WHERE carrier_id IS NOT NULL AND delay_days IS NOT NULL
    GROUP BY ALL
),
splits AS (
    SELECT s.carrier_id, s.day, count(*) FILTER (d.day < s.day) AS days_before, count(*) FILTER (d.day >= s.day) AS days_since,
           sum(d.n) FILTER (d.day < s.day) AS n1, sum(d.n) FILTER (d.day >= s.day) AS n2,
           sum(d.total) FILTER (d.day < s.day) AS t1, sum(d.total) FILTER (d.day >= s.day) AS t2, sum(d.squares) AS squares
    FROM days s JOIN days d USING (carrier_id)
    GROUP BY s.carrier_id, s.day
)
SELECT carrier_id, day AS shift_day, CAST(n1 AS BIGINT) AS deliveries_before, t1 / n1 AS avg_delay_before,
       CAST(n2 AS BIGINT) AS deliveries_since, t2 / n2 AS avg_delay_since,
       saved / (n1 * n2)::DOUBLE / nullif((n1 + n2) * squares - (t1 + t2) * (t1 + t2), 0) AS explained_share
FROM (SELECT *, ((n1 + n2) * t1 - n1 * (t1 + t2)) ** 2 AS saved FROM splits)
WHERE days_before >= 30 AND days_since >= 30
QUALIFY row_number() OVER (PARTITION BY carrier_id ORDER BY saved / (n1 * n2)::DOUBLE DESC, day) = 1
