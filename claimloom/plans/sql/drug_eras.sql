-- Supplied days, cut wherever more than 30 days are missing.
WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY bene_id, ingredient ORDER BY day) - 1 AS missing
    FROM supplied_days
), numbered AS (
    SELECT *, count(*) FILTER (missing > 30) OVER (PARTITION BY bene_id, ingredient ORDER BY day) AS era
    FROM gaps
), eras AS (
    SELECT bene_id, ingredient, min(day) AS start_dt, max(day) AS end_dt, count(*) AS days_covered
    FROM numbered GROUP BY bene_id, ingredient, era
)
SELECT bene_id, ingredient, start_dt, end_dt, count(*) AS n_fills, days_covered
FROM eras JOIN usable_fills USING (bene_id, ingredient)
WHERE fill_dt BETWEEN start_dt AND end_dt
GROUP BY ALL
