-- Distinct fills, people and spending per month and drug class.
SELECT date_trunc('month', fill_dt)::DATE AS month, coalesce(p.drug_class, 'unknown') AS drug_class,
       count(*) AS n_fills, count(DISTINCT bene_id) AS n_people,
       coalesce(sum(total_cost), 0) AS total_cost
FROM (SELECT DISTINCT * FROM stage_drug_events) LEFT JOIN drug_products p USING (ndc)
WHERE fill_dt IS NOT NULL
GROUP BY ALL
