-- Every log after 2025-05-31 00:00:00 UTC with its day window, closed on the right,
-- for DuckDB over view chain_logs. Times are UTC wall-clock values.
WITH logs AS (
    SELECT DISTINCT block_number, log_index, block_timestamp AT TIME ZONE 'UTC' AS ts FROM chain_logs
),
tagged AS (
    SELECT *, date_trunc('day', ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 DAY AS window_end
    FROM logs WHERE ts > TIMESTAMP '2025-05-31 00:00:00'
)
SELECT block_number, log_index, ts AS block_timestamp,
       greatest(window_end - INTERVAL 1 DAY, TIMESTAMP '2025-05-31 00:00:00') AS window_start, window_end
FROM tagged
