-- The members' services in 30-day periods around the index date.
WITH periods AS (
    SELECT unnest(['inpatient', 'outpatient', 'pde']) AS source, n::INTEGER AS period,
           if(n > 0, 30 * n - 29, 30 * n) AS first_day, if(n < 0, 30 * n + 29, 30 * n) AS last_day
    FROM range(-12, 13) AS t(n)
), used AS (SELECT * FROM distinct_services JOIN cohort_members USING (bene_id))
SELECT p.source, period, count(bene_id) AS n_rows, count(DISTINCT bene_id) AS n_people,
       coalesce(sum(amount), 0) AS amount
FROM periods p
LEFT JOIN used u ON u.source = p.source AND day - index_dt BETWEEN first_day AND last_day
GROUP BY ALL
