-- Each 2009 summary row with what the selection steps ask about it.
WITH onsets AS (
    SELECT bene_id, dx_dt AS index_dt,
           dx_dt - lag(dx_dt) OVER (PARTITION BY bene_id ORDER BY dx_dt) AS quiet_days
    FROM depression_days
    QUALIFY dx_dt = min(dx_dt) FILTER (year(dx_dt) = 2009) OVER (PARTITION BY bene_id)
)
SELECT *, (birth_dt <= DATE '1944-01-01') IS TRUE AS old_enough, drug_cover IS TRUE AS enrolled,
       no_managed_care IS TRUE AS fee_for_service, index_dt IS NOT NULL AS diagnosed,
       diagnosed AND (quiet_days <= 365) IS NOT TRUE AS newly_diagnosed,
       diagnosed AND (death_dt < index_dt) IS NOT TRUE AS alive,
       list_position([true, old_enough, enrolled, fee_for_service, diagnosed, newly_diagnosed, alive],
                     false) AS first_failed_step
FROM stage_beneficiaries
LEFT JOIN observed_year_pairs USING (bene_id, year)
LEFT JOIN onsets USING (bene_id)
WHERE year = 2009
