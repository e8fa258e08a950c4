-- Episodes of depression.
WITH onsets AS (
    SELECT bene_id, dx_dt AS index_dt FROM depression_days d
    WHERE NOT EXISTS (FROM depression_days e
                      WHERE e.bene_id = d.bene_id AND d.dx_dt - e.dx_dt BETWEEN 1 AND 365)
)
SELECT d.bene_id, index_dt, max(dx_dt) AS last_dt, count(*) AS n_days
FROM depression_days d ASOF JOIN onsets o ON d.bene_id = o.bene_id AND dx_dt >= index_dt
GROUP BY ALL
