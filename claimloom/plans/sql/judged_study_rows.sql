-- Each study with each summary row of its index year, and the step at which the row leaves; 8 if none.
WITH calendars AS (
    SELECT bene_id, condition_name, list(dx_dt) AS days FROM listed_condition_days GROUP BY ALL
), paired AS (
    SELECT *, list_min([day FOR day IN days IF year(day) = index_year]) AS index_dt
    FROM study_definitions
    JOIN stage_beneficiaries ON year = index_year
    LEFT JOIN observed_year_pairs USING (bene_id, year)
    LEFT JOIN calendars USING (bene_id, condition_name)
)
SELECT study_id, bene_id, index_dt, death_dt, followup_days,
       CASE WHEN (4 * (make_date(year, 1, 1) - birth_dt) >= 1461 * min_age) IS NOT TRUE THEN 2
            WHEN if(needs_drug_cover, drug_cover, medical_cover) IS NOT TRUE THEN 3
            WHEN NOT no_managed_care THEN 4
            WHEN index_dt IS NULL THEN 5
            WHEN len([day FOR day IN days IF index_dt - day BETWEEN 1 AND washout_days]) > 0 THEN 6
            WHEN death_dt < index_dt THEN 7
            ELSE 8 END AS exit_step
FROM paired
