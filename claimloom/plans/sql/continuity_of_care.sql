-- The share of all pairs of a person's visits in a year that were to one facility.
WITH visits AS (
    SELECT DISTINCT bene_id, year(from_dt)::INTEGER AS year, from_dt, prvdr_num FROM provider_claims
    WHERE setting = 'outpatient' AND prvdr_num IS NOT NULL
), compared AS (
    SELECT a.*, count(*) - 1 AS others, count(*) FILTER (a.prvdr_num = b.prvdr_num) - 1 AS alike
    FROM visits a JOIN visits b USING (bene_id, year) GROUP BY ALL
)
SELECT bene_id, year, count(*) AS n_visits, count(DISTINCT prvdr_num) AS n_facilities,
       (max(alike) + 1) / n_visits AS usual_share, sum(alike) / nullif(sum(others), 0) AS continuity
FROM compared GROUP BY bene_id, year
