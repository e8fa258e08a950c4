-- Shares by sex and race.
SELECT unnest(['Female', 'White', 'Black', 'Other', 'Hispanic']) AS variable,
       unnest([count(*) FILTER (sex = 'F'), count(*) FILTER (race_cd = '1'),
               count(*) FILTER (race_cd = '2'), count(*) FILTER (race_cd = '3'),
               count(*) FILTER (race_cd = '5')]) AS n,
       n / nullif(count(*), 0) AS share
FROM study_cohort
