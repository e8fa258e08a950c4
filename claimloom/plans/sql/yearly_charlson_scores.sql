-- Everybody's score in each year on file.
WITH found AS (SELECT DISTINCT bene_id, year, condition, weight, severe_form FROM charlson_diagnoses),
counted AS (
    SELECT * FROM found f ANTI JOIN found worse
    ON (worse.bene_id, worse.year, worse.condition) = (f.bene_id, f.year, f.severe_form)
)
SELECT bene_id, year, coalesce(sum(weight), 0)::BIGINT AS charlson_index,
       count(condition) AS n_conditions
FROM listed_years LEFT JOIN counted USING (bene_id, year)
GROUP BY ALL
