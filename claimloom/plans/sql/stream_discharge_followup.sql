-- Visits within 30 days of each discharge.
SELECT i.bene_id, discharge_dt, min(o.from_dt) AS first_visit_dt,
       count(DISTINCT o.from_dt) AS n_visit_days
FROM stage_inpatient i
LEFT JOIN stage_outpatient o ON o.bene_id = i.bene_id
                            AND o.from_dt BETWEEN discharge_dt + 1 AND discharge_dt + 30
WHERE i.bene_id IS NOT NULL AND discharge_dt IS NOT NULL
GROUP BY ALL
