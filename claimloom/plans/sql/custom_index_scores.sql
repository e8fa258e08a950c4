-- Person-years scored with the analysts' index.
WITH found AS (
    SELECT DISTINCT bene_id, year, condition_name, weight, severe_form
    FROM listed_condition_days JOIN condition_weights USING (condition_name)
)
SELECT f.bene_id, f.year, count(*) AS n_found, count(*) - count(worse.weight) AS n_counted,
       sum(if(worse.weight IS NULL, f.weight, 0))::BIGINT AS score
FROM found f
LEFT JOIN found worse
       ON worse.bene_id = f.bene_id AND worse.year = f.year AND worse.condition_name = f.severe_form
GROUP BY ALL
