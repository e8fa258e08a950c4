-- Every day of every person-year, counted by stratum for everybody and for cohort members.
WITH units AS (
    SELECT bene_id, year, died_on, coalesce(min(sex), 'unknown') AS unit_sex, year - year(min(birth_dt)) AS age
    FROM stage_beneficiaries JOIN listed_people USING (bene_id) GROUP BY bene_id, year, died_on
), days AS (
    SELECT u.*, index_dt, make_date(year, 1, 1) + unnest(range(366))::INTEGER AS day
    FROM units u LEFT JOIN person_level_cohort USING (bene_id)
), strata AS (
    SELECT year::VARCHAR AS period, unit_sex AS sex,
           CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 85 THEN '85+' WHEN age >= 75 THEN '75-84'
                WHEN age >= 65 THEN '65-74' ELSE '<65' END AS age_band,
           count(*) AS n_days, count(*) FILTER (day = died_on) AS n_deaths,
           count(*) FILTER (day - index_dt BETWEEN 0 AND 365) AS member_days,
           count(*) FILTER (day - index_dt BETWEEN 0 AND 365 AND day = died_on) AS member_deaths,
           member_days * n_deaths / n_days AS expected
    FROM days WHERE year(day) = year AND (day > died_on) IS NOT TRUE GROUP BY 1, 2, 3
), lines AS (
    FROM strata UNION ALL
    SELECT 'all', 'all', 'all', coalesce(sum(COLUMNS('days|deaths')), 0)::BIGINT, coalesce(sum(expected), 0)
    FROM strata
)
SELECT *, member_deaths / nullif(expected, 0) AS ratio FROM lines
