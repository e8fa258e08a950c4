-- Ids with services but no summary.
SELECT bene_id, count(*) FILTER (source = 'inpatient') AS n_inpatient,
       count(*) FILTER (source = 'outpatient') AS n_outpatient,
       count(*) FILTER (source = 'pde') AS n_fills, min(day) AS first_dt, max(day) AS last_dt
FROM all_services ANTI JOIN listed_people USING (bene_id)
GROUP BY ALL
