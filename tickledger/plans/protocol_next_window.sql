-- Each protocol's next window from its cursor (or earliest spec start), capped at
-- 2025-06-30 12:00:00 UTC, for DuckDB. Times are compared as UTC wall-clock values.
WITH starts AS (
    SELECT protocol, min(start_date AT TIME ZONE 'UTC') AS first_start FROM event_specs GROUP BY protocol
),
c AS (
    SELECT p.id AS protocol, coalesce(p.last_block_timestamp AT TIME ZONE 'UTC', s.first_start) AS last
    FROM protocol_cursors p LEFT JOIN starts s ON s.protocol = p.id
),
w AS (
    SELECT protocol, last, least(TIMESTAMP '2025-06-30 12:00:00', date_trunc('day', last) + INTERVAL 1 DAY) AS stop
    FROM c WHERE last IS NOT NULL AND last < TIMESTAMP '2025-06-30 12:00:00'
)
SELECT protocol, last AS window_start, stop AS window_end,
       stop + INTERVAL 1 DAY <= TIMESTAMP '2025-06-30 12:00:00' AS catch_up
FROM w
