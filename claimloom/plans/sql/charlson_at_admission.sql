-- The score on each admission day.
WITH admissions AS (
    SELECT DISTINCT bene_id, from_dt FROM stage_inpatient
    WHERE bene_id IS NOT NULL AND from_dt IS NOT NULL
), found AS (
    SELECT DISTINCT bene_id, from_dt, condition, weight, severe_form
    FROM admissions JOIN charlson_diagnoses USING (bene_id)
    WHERE from_dt - dx_dt BETWEEN 1 AND 365
), counted AS (
    SELECT * FROM found f ANTI JOIN found worse
    ON (worse.bene_id, worse.from_dt, worse.condition) = (f.bene_id, f.from_dt, f.severe_form)
)
SELECT bene_id, from_dt, coalesce(sum(weight), 0)::BIGINT AS charlson_index,
       count(condition) AS n_conditions
FROM admissions LEFT JOIN counted USING (bene_id, from_dt)
GROUP BY ALL
