, breaks AS (
    SELECT warehouse_code, confirmed_at, warehouse_task_id,
           coalesce(date_diff('second', lag(confirmed_at) OVER w, confirmed_at) > 1800, true) AS begins
    FROM stg_warehouse_events
    WHERE confirmed_at IS NOT NULL
    WINDOW w AS (PARTITION BY warehouse_code ORDER BY confirmed_at)
),
spells AS (
    SELECT warehouse_code, min(confirmed_at) AS started_at, max(confirmed_at) AS ended_at, count(DISTINCT warehouse_task_id) AS tasks
    FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY warehouse_code ORDER BY confirmed_at, begins DESC ROWS UNBOUNDED PRECEDING) AS spell FROM breaks)
    GROUP BY warehouse_code, spell
)
SELECT warehouse_code, started_at, ended_at, CAST(tasks AS BIGINT) AS tasks,
       CAST(date_diff('second', lag(ended_at) OVER (PARTITION BY warehouse_code ORDER BY started_at), started_at) AS BIGINT) AS idle_seconds
FROM spells
