-- Cases and people per year, sex, age band and condition, with subtotals.
WITH units AS (
    SELECT bene_id, year,
           if(bool_or(sex = 'F'), 'F', if(bool_or(sex = 'M'), 'M', 'unknown')) AS unit_sex,
           CASE WHEN min(birth_dt) IS NULL THEN 'unknown'
                WHEN year - year(min(birth_dt)) >= 85 THEN '85+'
                WHEN year - year(min(birth_dt)) >= 75 THEN '75-84'
                WHEN year - year(min(birth_dt)) >= 65 THEN '65-74' ELSE '<65' END AS unit_band,
           unnest((SELECT list(DISTINCT condition) FROM charlson_prefixes)) AS condition
    FROM stage_beneficiaries WHERE bene_id IS NOT NULL
    GROUP BY bene_id, year
), cases AS (SELECT DISTINCT bene_id, year, condition, 1 AS is_case FROM charlson_diagnoses)
SELECT year, coalesce(unit_sex, 'all') AS sex, coalesce(unit_band, 'all') AS age_band, condition,
       count(*) AS n_people, count(is_case) AS n_cases, n_cases / n_people AS prevalence
FROM units LEFT JOIN cases USING (bene_id, year, condition)
GROUP BY year, condition, CUBE (unit_sex, unit_band)
