-- Token transfers strictly after 2025-06-10 00:00:00 UTC, rows as stored, for DuckDB.
SELECT token_address, from_address, to_address, value, transaction_hash, log_index, block_number, block_timestamp
FROM token_transfers
WHERE block_timestamp > TIMESTAMPTZ '2025-06-10 00:00:00+00'
