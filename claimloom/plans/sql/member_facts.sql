-- Each member's score and first admission in follow-up.
SELECT m.bene_id, coalesce(any_value(charlson_index), 0) AS charlson_index,
       min(from_dt) FILTER (from_dt - index_dt BETWEEN 1 AND 365) AS first_admit_dt
FROM cohort_members m
LEFT JOIN charlson_scores USING (bene_id)
LEFT JOIN stage_inpatient USING (bene_id)
GROUP BY ALL
