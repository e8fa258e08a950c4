-- Rows kept and lost at each step of each study.
SELECT study_id, step, count(*) FILTER (exit_step > step) AS n_remaining,
       count(*) FILTER (exit_step = step) AS excluded
FROM (SELECT study_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS step FROM study_definitions)
LEFT JOIN judged_study_rows USING (study_id)
GROUP BY ALL
