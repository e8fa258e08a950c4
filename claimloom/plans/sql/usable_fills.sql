-- The distinct fills that exposure is computed from.
SELECT DISTINCT bene_id, pde_id, fill_dt, ndc, days_supply, ingredient, drug_class
FROM stage_drug_events JOIN drug_products USING (ndc)
WHERE bene_id IS NOT NULL AND fill_dt IS NOT NULL AND days_supply BETWEEN 1 AND 365
