-- Lower-cased token addresses transferred after chain 1's token cursor and absent
-- from the seed under the same normalisation, for DuckDB.
WITH cursor AS (SELECT max(last_block_timestamp) AS c FROM token_cursors WHERE chain = 1)
SELECT DISTINCT lower(trim(t.token_address)) AS token_address
FROM token_transfers t, cursor
WHERE t.block_timestamp > cursor.c
EXCEPT
SELECT lower(trim(address)) FROM token_seed
