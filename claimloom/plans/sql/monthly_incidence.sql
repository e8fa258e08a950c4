-- New diagnoses per month among the continuously enrolled.
WITH enrolled AS (SELECT bene_id, year FROM observed_year_pairs WHERE drug_cover AND no_managed_care),
onsets AS (
    SELECT bene_id, condition, date_trunc('month', dx_dt)::DATE AS month
    FROM condition_days d JOIN enrolled USING (bene_id, year)
    WHERE NOT EXISTS (FROM condition_days e WHERE e.bene_id = d.bene_id
                      AND e.condition = d.condition AND d.dx_dt - e.dx_dt BETWEEN 1 AND 365)
), calendar AS (
    SELECT make_date(2009 + n // 12, n % 12 + 1, 1) AS month,
           unnest((SELECT list(DISTINCT condition) || ['depression'] FROM charlson_prefixes))
               AS condition,
           (SELECT count(*) FROM enrolled WHERE year = 2009 + n // 12) AS n_enrolled
    FROM range(24) AS t(n)
)
SELECT month, condition, n_enrolled, count(DISTINCT bene_id) AS n_new,
       1000 * n_new / nullif(n_enrolled, 0) AS rate_per_1000
FROM calendar LEFT JOIN onsets USING (month, condition)
GROUP BY month, condition, n_enrolled
