-- The token dimension from its seed, one row per trimmed lower-cased address, for DuckDB.
SELECT address, name, symbol, decimals, type FROM (
    SELECT lower(trim(address)) AS address, name, symbol, decimals, type,
           row_number() OVER (PARTITION BY lower(trim(address))
                              ORDER BY decimals DESC NULLS LAST, name, symbol, type) AS rn
    FROM token_seed
) WHERE rn = 1
