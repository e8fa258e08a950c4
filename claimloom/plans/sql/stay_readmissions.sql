-- What followed each stay.
WITH stays AS (
    SELECT bene_id, start_dt, end_dt,
           (SELECT min(n.start_dt) FROM hospital_stays n
            WHERE n.bene_id = s.bene_id AND n.start_dt > s.start_dt) AS next_start_dt
    FROM hospital_stays s
)
SELECT s.*, (next_start_dt - end_dt)::INTEGER AS gap_days,
       CASE WHEN died_on <= end_dt THEN 'died_by_discharge'
            WHEN next_start_dt <= end_dt + 30 THEN 'readmitted'
            WHEN died_on <= end_dt + 30 THEN 'died'
            WHEN end_dt + 30 > DATE '2010-12-31' THEN 'incomplete' ELSE 'none' END AS status
FROM stays s LEFT JOIN listed_people USING (bene_id)
