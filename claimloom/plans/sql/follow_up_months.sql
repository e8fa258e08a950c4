-- Every member's months begun, with treatment and score on the first day of each.
WITH members AS (
    SELECT *, if(bene_id IN (SELECT bene_id FROM enrollment_spans WHERE year(end_dt) = 2010),
                 days_followed, least(days_followed, DATE '2009-12-31' - index_dt))::INTEGER AS final_day
    FROM person_level_cohort
), months AS (
    SELECT *, 30 * month - 29 AS day, month = ceil(final_day / 30) AS is_last
    FROM (SELECT *, unnest(generate_series(1, 13))::INTEGER AS month FROM members) WHERE day <= final_day
), found AS (
    SELECT DISTINCT bene_id, month, condition, weight, severe_form
    FROM months JOIN charlson_diagnoses USING (bene_id) WHERE index_dt + day - dx_dt BETWEEN 1 AND 365
), scores AS (
    SELECT bene_id, month, sum(weight)::BIGINT AS score
    FROM found f ANTI JOIN found worse
    ON (worse.bene_id, worse.month, worse.condition) = (f.bene_id, f.month, f.severe_form)
    GROUP BY ALL
)
SELECT bene_id, month, exposed AS treated, coalesce(score, 0) AS charlson_index,
       is_last AND index_dt + final_day IS NOT DISTINCT FROM first_admit_dt AS admitted,
       is_last AND index_dt + final_day IS DISTINCT FROM first_admit_dt AND final_day < 365 AS censored,
       age_at_index, female
FROM months LEFT JOIN scores USING (bene_id, month) JOIN exposure_intervals USING (bene_id)
WHERE day BETWEEN first_day AND last_day
