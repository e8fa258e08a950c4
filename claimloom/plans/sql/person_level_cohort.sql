-- One row per member who was alive on the index date by every summary.
WITH members AS (
    SELECT bene_id, index_dt, (4 * (index_dt - min(birth_dt)) // 1461)::INTEGER AS age_at_index,
           count(*) FILTER (sex = 'F') > 0 AS female
    FROM cohort_entries GROUP BY bene_id, index_dt
)
SELECT m.*, charlson_index,
       if(charlson_index = 0, '0', if(charlson_index < 3, '1-2', '3+')) AS charlson_band,
       died_on AS death_dt, first_admit_dt,
       least(first_admit_dt - index_dt, died_on - index_dt, 365)::INTEGER AS days_followed,
       CASE index_dt + days_followed WHEN first_admit_dt THEN 'admitted' WHEN died_on THEN 'died'
            ELSE 'censored' END AS outcome
FROM members m JOIN member_facts USING (bene_id) JOIN listed_people USING (bene_id)
WHERE (died_on < index_dt) IS NOT TRUE
