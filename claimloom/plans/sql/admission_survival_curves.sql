-- Kaplan-Meier and Aalen-Johansen estimates per comorbidity band.
WITH members AS (
    SELECT unnest([charlson_band, 'all']) AS band, days_followed, outcome FROM person_level_cohort
), days AS (SELECT DISTINCT band, days_followed AS day FROM members),
counts AS (
    SELECT band AS charlson_band, day, count(*) AS n_at_risk,
           count(*) FILTER (days_followed = day AND outcome = 'admitted') AS n_admitted,
           count(*) FILTER (days_followed = day AND outcome = 'died') AS n_died,
           count(*) FILTER (days_followed = day AND outcome = 'censored') AS n_censored
    FROM days JOIN members USING (band) WHERE days_followed >= day GROUP BY ALL
), products AS (
    SELECT *, product(1 - n_admitted / n_at_risk) OVER so_far AS survival,
           product(1 - (n_admitted + n_died) / n_at_risk)
               OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spared
    FROM counts WINDOW so_far AS (PARTITION BY charlson_band ORDER BY day)
)
SELECT * EXCLUDE (spared),
       sum(coalesce(spared, 1) * n_admitted / n_at_risk)
           OVER (PARTITION BY charlson_band ORDER BY day) AS cumulative_incidence
FROM products
