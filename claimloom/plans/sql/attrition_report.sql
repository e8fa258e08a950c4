-- Rows kept and lost at each step.
WITH steps(step, criterion) AS (
    VALUES (1, 'Beneficiaries with a 2009 record'),
           (2, 'Aged 65 or older on Jan 1, 2009'),
           (3, 'Continuous Part A, B, and D coverage in 2008-2009'),
           (4, 'Fee-for-service only (no HMO months) in 2008-2009'),
           (5, 'Depression diagnosis in 2009 (index date = first)'),
           (6, 'New diagnosis: none in the prior 365 days'),
           (7, 'Alive on the index date')
), exits AS (SELECT coalesce(first_failed_step, 8) AS exit_step FROM judged_summary_rows)
SELECT step, criterion, count(*) FILTER (exit_step > step) AS n_remaining,
       count(*) FILTER (exit_step = step) AS excluded
FROM steps LEFT JOIN exits ON exit_step >= step
GROUP BY ALL
