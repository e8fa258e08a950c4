-- Cohort size and outcomes under sixteen designs.
WITH designs AS (
    SELECT [0, 90, 180, 365][n // 4 + 1] AS washout_days, [180, 365][n // 2 % 2 + 1] AS followup_days,
           n % 2 = 0 AS needs_drug_cover
    FROM range(16) AS t(n)
), candidates AS (
    SELECT j.*, from_dt - index_dt AS admitted_after
    FROM judged_summary_rows j LEFT JOIN stage_inpatient USING (bene_id)
    WHERE old_enough AND fee_for_service AND alive
)
SELECT washout_days, followup_days, needs_drug_cover, count(DISTINCT bene_id) AS n_people,
       count(DISTINCT bene_id) FILTER (admitted_after BETWEEN 1 AND followup_days) AS n_hospitalized,
       count(DISTINCT bene_id) FILTER (death_dt - index_dt <= followup_days) AS n_died
FROM designs
LEFT JOIN candidates ON if(needs_drug_cover, drug_cover, medical_cover)
                    AND (quiet_days <= washout_days) IS NOT TRUE
GROUP BY ALL
