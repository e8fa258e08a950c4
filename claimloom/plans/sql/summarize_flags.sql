-- Shares with the summary flag and with each outcome.
SELECT unnest(['cms_depression_flag_2009', 'hospitalized_1y', 'died_1y']) AS variable,
       unnest([count(*) FILTER (cms_depression_flag_2009), count(*) FILTER (hospitalized_1y),
               count(*) FILTER (died_1y)]) AS n,
       n / nullif(count(*), 0) AS share
FROM study_cohort
