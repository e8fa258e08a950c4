-- The regimen of every single followed day, reduced to steps and counted by leading part.
WITH followed AS (
    SELECT bene_id, min(dx_dt) AS index_dt, least(min(died_on), DATE '2010-12-31') AS last_dt
    FROM depression_days LEFT JOIN listed_people USING (bene_id) GROUP BY bene_id
), supplied AS (
    SELECT DISTINCT bene_id, ingredient, fill_dt + unnest(range(days_supply))::INTEGER AS day
    FROM antidepressant_fills
), gaps AS (
    SELECT *, lead(day) OVER (PARTITION BY bene_id, ingredient ORDER BY day) - day AS to_next FROM supplied
), bridged AS (
    SELECT bene_id, ingredient, day + unnest(range(if(to_next <= 31, to_next, 1)))::INTEGER AS day FROM gaps
), regimens AS (
    SELECT bene_id, day - index_dt AS days, string_agg(ingredient, '+' ORDER BY ingredient) AS regimen
    FROM bridged JOIN followed USING (bene_id) WHERE day BETWEEN index_dt AND last_dt GROUP BY ALL
), steps AS (
    FROM regimens QUALIFY regimen IS DISTINCT FROM lag(regimen) OVER (PARTITION BY bene_id ORDER BY days)
), parts AS (
    SELECT array_to_string(list(regimen) OVER so_far, '>') AS pathway, days,
           (row_number() OVER so_far)::INTEGER AS n_steps, count(*) OVER (PARTITION BY bene_id) AS all_steps
    FROM steps WINDOW so_far AS (PARTITION BY bene_id ORDER BY days)
)
SELECT pathway, n_steps, count(*) AS n_people, count(*) FILTER (n_steps = all_steps) AS n_ending,
       median(days) AS median_days
FROM parts GROUP BY pathway, n_steps
