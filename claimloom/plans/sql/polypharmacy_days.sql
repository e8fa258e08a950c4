-- Days per person and year by the number of ingredients in supply.
WITH loads AS (SELECT bene_id, day, count(*)::INTEGER AS n FROM supplied_days GROUP BY ALL)
SELECT bene_id, year(day)::INTEGER AS year, count(*)::INTEGER AS days_any,
       count(*) FILTER (n >= 2)::INTEGER AS days_two_plus,
       count(*) FILTER (n >= 5)::INTEGER AS days_five_plus,
       max(n) AS max_load, first(day ORDER BY n DESC, day) AS peak_dt
FROM loads WHERE year(day) BETWEEN 2008 AND 2010 GROUP BY ALL
