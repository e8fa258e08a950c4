-- A claim opens a stay if no earlier claim reaches the day before it.
WITH claims AS (
    SELECT DISTINCT *, if(thru_dt >= from_dt, thru_dt, from_dt) AS last_dt
    FROM stage_inpatient WHERE bene_id IS NOT NULL AND from_dt IS NOT NULL
), openings AS (
    SELECT DISTINCT bene_id, from_dt AS start_dt FROM claims c
    WHERE NOT EXISTS (FROM claims e WHERE e.bene_id = c.bene_id
                      AND e.from_dt < c.from_dt AND e.last_dt + 1 >= c.from_dt)
)
SELECT c.bene_id, start_dt, max(last_dt) AS end_dt, (end_dt - start_dt + 1)::INTEGER AS n_days,
       count(DISTINCT clm_id) AS n_claims, coalesce(sum(payment), 0) AS payment
FROM claims c ASOF JOIN openings o ON c.bene_id = o.bene_id AND from_dt >= start_dt
GROUP BY c.bene_id, start_dt
