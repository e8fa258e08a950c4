-- The prefixes of each condition's ranges.
WITH numbered AS (
    SELECT condition_name, length(code_lo) AS width,
           unnest(generate_series(TRY_CAST(code_lo AS BIGINT), TRY_CAST(code_hi AS BIGINT))) AS n
    FROM condition_ranges
    WHERE code_lo != code_hi AND code_lo SIMILAR TO '[0-9]+' AND code_hi SIMILAR TO '[0-9]+'
), prefixes(condition_name, prefix) AS (
    SELECT condition_name, repeat('0', width - length(n::VARCHAR)) || n FROM numbered
    UNION ALL SELECT condition_name, code_lo FROM condition_ranges WHERE code_lo = code_hi
)
SELECT condition_name, prefix, count(*) AS n_ranges FROM prefixes GROUP BY ALL
