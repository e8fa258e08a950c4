-- The twenty most widespread principal diagnoses per setting and year.
WITH counts AS (
    SELECT setting, year, icd9, count(DISTINCT bene_id) AS n_people,
           count(DISTINCT (bene_id, dx_dt)) AS n_person_days
    FROM dated_diagnoses WHERE dx_position = 1 GROUP BY ALL
)
SELECT setting, year,
       rank() OVER (PARTITION BY setting, year ORDER BY -n_people, -n_person_days, icd9)::INTEGER
           AS place,
       icd9, n_people, n_person_days
FROM counts QUALIFY place <= 20
