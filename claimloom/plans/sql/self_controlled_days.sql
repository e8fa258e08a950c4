-- Each person's enrolled days and admissions by period of antidepressant use, counted day by day.
WITH supplied AS (
    SELECT bene_id, day, coalesce(day - lag(day) OVER person > 31, true) AS opens,
           lead(day) OVER person - day <= 31 AS bridged
    FROM (SELECT DISTINCT bene_id, day FROM supplied_days WHERE drug_class = 'antidepressant')
    WINDOW person AS (PARTITION BY bene_id ORDER BY day)
), openings AS (SELECT bene_id, day FROM supplied WHERE opens),
days AS (SELECT bene_id, start_dt + unnest(range(n_days))::INTEGER AS day FROM enrollment_spans)
SELECT d.bene_id,
       CASE WHEN s.day = d.day OR s.bridged THEN if(d.day - began.day < 30, 'early_use', 'later_use')
            WHEN coming.day - d.day <= 30 THEN 'before_start' ELSE 'unexposed' END AS period,
       count(*) AS days, count(start_dt) AS events
FROM days d
ASOF LEFT JOIN supplied s ON s.bene_id = d.bene_id AND d.day >= s.day
ASOF LEFT JOIN openings began ON began.bene_id = d.bene_id AND d.day >= began.day
ASOF LEFT JOIN openings coming ON coming.bene_id = d.bene_id AND d.day < coming.day
LEFT JOIN hospital_stays h ON h.bene_id = d.bene_id AND start_dt = d.day
GROUP BY ALL
