-- Each person's latest record; among rows of that year, the one that sorts last.
WITH ranked AS (
    SELECT bene_id, year, birth_dt, sex, race_cd, state_cd,
           min(year) OVER person AS first_year, count(DISTINCT year) OVER person AS n_years,
           min(death_dt) OVER person AS earliest_death_dt,
           count(DISTINCT death_dt) OVER person AS n_death_dates
    FROM stage_beneficiaries
    WINDOW person AS (PARTITION BY bene_id)
)
SELECT DISTINCT ON (bene_id) * FROM ranked ORDER BY ALL DESC NULLS LAST
