-- The pool table over the whole log table, for DuckDB over views chain_logs,
-- event_specs and token_seed: latest creation per pool and both tokens' decimals.
WITH logs AS (
    SELECT DISTINCT block_number, log_index, block_timestamp, lower(address) AS address,
           list_transform(topics, lambda t: lower(t)) AS topics, lower(data) AS data
    FROM chain_logs
),
spec AS (
    SELECT DISTINCT event_name, lower(topic) AS topic FROM event_specs WHERE protocol = 'pool_core_mainnet'
),
ok AS (
    SELECT l.*, s.event_name, substr(l.data, 3) AS d
    FROM logs l JOIN spec s ON l.topics[1] = s.topic
    WHERE l.data IS NOT NULL AND regexp_full_match(l.data, '0x[0-9a-f]*')
      AND list_bool_and(list_transform(l.topics, lambda t: regexp_full_match(coalesce(t, ''), '0x[0-9a-f]{64}')))
),
words AS (
    SELECT *,
           substr(topics[2], 3) AS t1, substr(topics[3], 3) AS t2, substr(topics[4], 3) AS t3,
           substr(d, 1, 64) AS w0, substr(d, 65, 64) AS w1, substr(d, 129, 64) AS w2,
           substr(d, 193, 64) AS w3, substr(d, 257, 64) AS w4
    FROM ok
),
typed AS (
    SELECT *,
           CASE WHEN substr(t2, 1, 58) = repeat('0', 58) AND ('0x' || right(t2, 6))::BIGINT < 8388608 THEN ('0x' || right(t2, 6))::BIGINT
                WHEN substr(t2, 1, 58) = repeat('f', 58) AND ('0x' || right(t2, 6))::BIGINT >= 8388608 THEN ('0x' || right(t2, 6))::BIGINT - 16777216 END AS tl,
           CASE WHEN substr(t3, 1, 58) = repeat('0', 58) AND ('0x' || right(t3, 6))::BIGINT < 8388608 THEN ('0x' || right(t3, 6))::BIGINT
                WHEN substr(t3, 1, 58) = repeat('f', 58) AND ('0x' || right(t3, 6))::BIGINT >= 8388608 THEN ('0x' || right(t3, 6))::BIGINT - 16777216 END AS tu,
           CASE WHEN substr(w1, 1, 32) = repeat('0', 32) THEN ('0x' || substr(w1, 33))::UHUGEINT END AS mint_amount,
           CASE WHEN substr(w0, 1, 32) = repeat('0', 32) THEN ('0x' || substr(w0, 33))::UHUGEINT END AS burn_amount
    FROM words
),
created AS (
    SELECT '0x' || right(w1, 40) AS pool, '0x' || right(t1, 40) AS token_0, '0x' || right(t2, 40) AS token_1,
           ('0x' || right(t3, 6))::BIGINT AS fee,
           CASE WHEN ('0x' || right(w0, 6))::BIGINT >= 8388608 THEN ('0x' || right(w0, 6))::BIGINT - 16777216
                ELSE ('0x' || right(w0, 6))::BIGINT END AS tick_spacing,
           block_number, log_index
    FROM typed
    WHERE event_name = 'PoolCreated' AND len(topics) = 4 AND length(d) = 128
      AND substr(t3, 1, 58) = repeat('0', 58)
      AND ((substr(w0, 1, 58) = repeat('0', 58) AND ('0x' || right(w0, 6))::BIGINT < 8388608)
           OR (substr(w0, 1, 58) = repeat('f', 58) AND ('0x' || right(w0, 6))::BIGINT >= 8388608))
),
pools AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pool ORDER BY block_number DESC, log_index DESC) AS rn FROM created
    ) WHERE rn = 1
),
decimals AS (
    SELECT lower(trim(address)) AS address, max(decimals) AS decimals FROM token_seed GROUP BY 1
)
SELECT p.pool, p.token_0, p.token_1, d0.decimals AS decimals_0, d1.decimals AS decimals_1,
       p.fee::INTEGER AS fee, p.tick_spacing::INTEGER AS tick_spacing
FROM pools p
LEFT JOIN decimals d0 ON d0.address = p.token_0
LEFT JOIN decimals d1 ON d1.address = p.token_1
