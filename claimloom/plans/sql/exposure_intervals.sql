-- Each day of follow-up, on or off antidepressants, gathered into runs.
WITH days AS (
    SELECT *, unnest(generate_series(1, days_followed))::INTEGER AS day FROM person_level_cohort
), supply AS (
    SELECT bene_id, day, lead(day) OVER (PARTITION BY bene_id, ingredient ORDER BY day) - day AS step
    FROM supplied_days WHERE drug_class = 'antidepressant'
), in_era AS (
    SELECT DISTINCT bene_id, day + unnest(range(if(step <= 31, step, 1)))::INTEGER AS era_day FROM supply
), marked AS (
    SELECT d.*, era_day IS NOT NULL AS exposed,
           day - row_number() OVER (PARTITION BY d.bene_id, exposed ORDER BY day) AS run
    FROM days d LEFT JOIN in_era e ON e.bene_id = d.bene_id AND era_day = index_dt + day
)
SELECT bene_id, min(day) AS first_day, max(day) AS last_day, exposed,
       bool_or(outcome = 'admitted' AND day = days_followed) AS admitted
FROM marked GROUP BY bene_id, exposed, run
