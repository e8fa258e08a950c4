-- Episodes of 90 days, found one after another.
WITH RECURSIVE days AS (
    SELECT bene_id, from_dt AS day, bool_or(setting = 'inpatient') AS admission
    FROM provider_claims WHERE bene_id IS NOT NULL AND from_dt IS NOT NULL GROUP BY ALL
), starts(bene_id, episode_no, start_dt) AS (
    SELECT bene_id, 1, min(day) FROM days GROUP BY bene_id
    UNION ALL
    SELECT bene_id, episode_no + 1, min(day) FROM starts JOIN days USING (bene_id)
    WHERE day >= start_dt + 90 GROUP BY bene_id, episode_no
)
SELECT bene_id, episode_no, start_dt, max(day) AS last_service_dt, count(*) AS n_service_days,
       bool_or(admission) AS had_admission
FROM starts JOIN days USING (bene_id)
WHERE day - start_dt BETWEEN 0 AND 89
GROUP BY ALL
