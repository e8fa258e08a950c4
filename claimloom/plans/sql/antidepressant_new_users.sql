-- Observable people who start an antidepressant in 2009.
WITH starts AS (
    SELECT bene_id, min(fill_dt) AS start_dt FROM antidepressant_fills
    WHERE year(fill_dt) = 2009 GROUP BY ALL
)
SELECT bene_id, start_dt, min(ingredient) FILTER (fill_dt = start_dt) AS ingredient,
       count(DISTINCT ingredient) FILTER (fill_dt = start_dt) AS n_ingredients,
       (SELECT max(dx_dt) FROM depression_days d
        WHERE d.bene_id = s.bene_id AND start_dt - dx_dt BETWEEN 0 AND 365) AS last_depression_dt
FROM starts s JOIN antidepressant_fills USING (bene_id) JOIN listed_people USING (bene_id)
WHERE (died_on < start_dt) IS NOT TRUE
  AND bene_id IN (SELECT bene_id FROM judged_summary_rows WHERE coalesce(first_failed_step, 8) > 4)
GROUP BY s.bene_id, start_dt
HAVING NOT bool_or(start_dt - fill_dt BETWEEN 1 AND 365)
