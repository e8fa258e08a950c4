-- Observed and expected admissions; a member's share is the pooled hazard summed over their days.
WITH hazards AS (
    SELECT days_followed AS day,
           1 / (SELECT count(*) FROM person_level_cohort r WHERE r.days_followed >= e.days_followed)
               AS hazard
    FROM person_level_cohort e WHERE outcome = 'admitted'
)
SELECT charlson_band, female, count(*) AS n_people,
       count(*) FILTER (outcome = 'admitted') AS n_admitted,
       sum(days_followed)::DOUBLE / 365.25 AS person_years,
       1000 * n_admitted / nullif(person_years, 0) AS rate_per_1000,
       sum((SELECT coalesce(sum(hazard), 0) FROM hazards WHERE day <= days_followed))
           AS expected_admitted
FROM person_level_cohort GROUP BY charlson_band, female
