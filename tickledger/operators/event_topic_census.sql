-- Daily census of log traffic by lower-cased topic0 and topic count, for DuckDB over
-- views chain_logs and event_specs. Days are UTC dates.
WITH logs AS (
    SELECT DISTINCT block_number, log_index,
           CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
           lower(topics[1]) AS topic0, len(topics)::INTEGER AS topic_count, lower(address) AS emitter
    FROM chain_logs
)
SELECT day, topic0, topic_count, count(*) AS logs, count(DISTINCT emitter) AS emitters,
       coalesce(topic0 IN (SELECT lower(topic) FROM event_specs), false) AS known
FROM logs
GROUP BY day, topic0, topic_count
