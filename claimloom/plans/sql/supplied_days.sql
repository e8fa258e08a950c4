-- Every day on which a person has a supply of an ingredient.
SELECT DISTINCT bene_id, ingredient, drug_class, fill_dt + unnest(range(days_supply))::INTEGER AS day
FROM usable_fills
