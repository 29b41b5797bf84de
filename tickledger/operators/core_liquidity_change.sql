-- Net liquidity change per (owner, pool, tick_lower, tick_upper) over the whole log
-- table, for DuckDB over views chain_logs and event_specs.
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
moves AS (
    SELECT '0x' || right(t1, 40) AS owner, address AS pool, tl AS tick_lower, tu AS tick_upper, mint_amount::HUGEINT AS amount
    FROM typed
    WHERE event_name = 'Mint' AND len(topics) = 4 AND length(d) = 256 AND tl IS NOT NULL AND tu IS NOT NULL
      AND mint_amount < 100000000000000000000000000000000000000::UHUGEINT
    UNION ALL
    SELECT '0x' || right(t1, 40), address, tl, tu, -(burn_amount::HUGEINT)
    FROM typed
    WHERE event_name = 'Burn' AND len(topics) = 4 AND length(d) = 192 AND tl IS NOT NULL AND tu IS NOT NULL
      AND burn_amount < 100000000000000000000000000000000000000::UHUGEINT
),
liquidity AS (
    SELECT owner, pool, tick_lower, tick_upper, sum(amount) AS liquidity FROM moves GROUP BY ALL
)
SELECT owner, pool, tick_lower::INTEGER AS tick_lower, tick_upper::INTEGER AS tick_upper, liquidity FROM liquidity
