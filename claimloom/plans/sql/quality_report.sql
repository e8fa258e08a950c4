-- The violation lists, counted per rule.
WITH findings(check_name, n) AS (
    SELECT check_name, n_surplus FROM duplicate_keys
    UNION ALL SELECT check_name, 1 FROM beneficiary_violations
    UNION ALL SELECT check_name, 1 FROM claim_violations
    UNION ALL SELECT check_name, 1 FROM fill_violations
), sizes(source, n_rows) AS (
    SELECT source, count(*) FROM all_services GROUP BY ALL
    UNION ALL SELECT 'bene', count(*) FROM raw_summaries
), counts AS (
    SELECT rule_no, check_name, coalesce(sum(n), 0)::BIGINT AS n_flagged,
           coalesce(any_value(n_rows), 0) AS n_records
    FROM quality_rules
    LEFT JOIN findings USING (check_name)
    LEFT JOIN sizes ON source = split_part(check_name, ':', 1)
    GROUP BY ALL
)
SELECT *, ((1000000 * n_flagged // nullif(n_records, 0) + 5) // 10) / 1000 AS pct_flagged FROM counts
