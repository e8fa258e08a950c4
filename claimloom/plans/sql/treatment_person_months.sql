-- Each member's state on the eve of every 30-day month begun at risk, and how the month ended.
WITH members AS (
    SELECT m.*, coalesce(covered_to, DATE '2009-12-31') AS end_dt,
           least(index_dt + days_followed, end_dt) AS last_dt,
           outcome = 'admitted' AND first_admit_dt <= end_dt AS ends_admitted,
           unnest(generate_series(1, 13))::INTEGER AS month
    FROM person_level_cohort m
    LEFT JOIN (SELECT bene_id, end_dt AS covered_to FROM enrollment_spans WHERE year(end_dt) = 2010) USING (bene_id)
    WHERE NOT EXISTS (FROM antidepressant_fills f
                      WHERE f.bene_id = m.bene_id AND index_dt - fill_dt BETWEEN 1 AND 365)
), months AS (
    SELECT *, index_dt + 30 * (month - 1) AS eve FROM members
    WHERE last_dt > eve OR last_dt = eve AND NOT ends_admitted
), found AS (
    SELECT DISTINCT bene_id, month, condition, weight, severe_form
    FROM months JOIN charlson_diagnoses USING (bene_id)
    WHERE dx_dt BETWEEN index_dt - 365 AND eve
), scores AS (
    SELECT bene_id, month, sum(weight)::BIGINT AS score
    FROM found f ANTI JOIN found worse
    ON (worse.bene_id, worse.month, worse.condition) = (f.bene_id, f.month, f.severe_form)
    GROUP BY ALL
)
SELECT bene_id, month,
       EXISTS (FROM antidepressant_fills f WHERE f.bene_id = m.bene_id AND fill_dt >= index_dt
               AND eve - fill_dt BETWEEN 0 AND days_supply + 29) AS treated,
       age_at_index, female, coalesce(score, 0) AS charlson_index,
       (SELECT count(DISTINCT from_dt) FROM stage_outpatient c
        WHERE c.bene_id = m.bene_id AND eve - from_dt BETWEEN 0 AND 29) AS visit_days,
       ends_admitted AND last_dt <= eve + 30 AS admitted,
       NOT ends_admitted AND last_dt < least(eve + 30, index_dt + 365) AS censored
FROM months m LEFT JOIN scores USING (bene_id, month)
