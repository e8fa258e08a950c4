-- Fills and their violations per month.
SELECT date_trunc('month', fill_dt)::DATE AS month, count(*) FILTER (rule_no = 0) AS n_records,
       count(*) FILTER (rule_no = 15) AS n_bad_supply, count(*) FILTER (rule_no = 16) AS n_after_death,
       count(*) FILTER (rule_no = 17) AS n_uncovered
FROM (SELECT fill_dt, rule_no FROM fill_violations UNION ALL SELECT fill_dt, 0 FROM stage_drug_events)
GROUP BY ALL
