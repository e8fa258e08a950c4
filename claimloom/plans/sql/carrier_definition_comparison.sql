-- Index dates without and with physician claims.
WITH days AS (
    SELECT bene_id, dx_dt FROM depression_days
    UNION
    SELECT bene_id, dx_dt FROM carrier_diagnoses
    WHERE left(icd9, 4) IN ('2962', '2963', '3004') OR left(icd9, 3) = '311'
), firsts AS (
    SELECT bene_id, min(dx_dt) FILTER (year(dx_dt) = 2009) AS index_with, list(dx_dt) AS all_days
    FROM days GROUP BY ALL
), selected AS (
    SELECT DISTINCT bene_id, index_with
    FROM firsts JOIN judged_summary_rows USING (bene_id)
    WHERE old_enough AND enrolled AND fee_for_service AND index_with IS NOT NULL
      AND len([day FOR day IN all_days IF index_with - day BETWEEN 1 AND 365]) = 0
      AND (death_dt < index_with) IS NOT TRUE
)
SELECT bene_id, index_dt AS index_without, index_with,
       CASE WHEN index_with = index_dt THEN 'same' WHEN index_with < index_dt THEN 'earlier'
            WHEN index_dt IS NULL THEN 'added' WHEN index_with IS NULL THEN 'dropped' END AS change
FROM cohort_members FULL JOIN selected USING (bene_id)
