-- Shares by band of the score.
SELECT unnest(['0', '1-2', '3+']) AS variable,
       unnest([count(*) FILTER (charlson_index = 0), count(*) FILTER (charlson_index IN (1, 2)),
               count(*) FILTER (charlson_index > 2)]) AS n,
       n / nullif(count(*), 0) AS share
FROM study_cohort
