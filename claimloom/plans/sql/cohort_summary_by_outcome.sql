-- Totals, means and standard deviations per stratum and variable.
WITH variables AS (
    SELECT unnest(names) AS variable, generate_subscripts(names, 1) AS slot
    FROM (SELECT ['age_at_index', 'charlson_index', 'female', 'race_white', 'race_black',
                  'race_other', 'race_hispanic', 'charlson_0', 'charlson_1_2', 'charlson_3_plus',
                  'depression_flag', 'died_1y'] AS names)
), lines AS (
    SELECT *, unnest(['all', 'hospitalized', 'not_hospitalized']) AS stratum FROM variables
), measured AS (
    SELECT unnest(['all', if(hospitalized_1y, 'hospitalized', 'not_hospitalized')]) AS stratum,
           [age_at_index, charlson_index] || [
               (test IS TRUE)::BIGINT FOR test IN [
                   sex = 'F', race_cd = '1', race_cd = '2', race_cd = '3', race_cd = '5',
                   charlson_index = 0, charlson_index IN (1, 2), charlson_index > 2,
                   cms_depression_flag_2009, died_1y]] AS numbers
    FROM study_cohort
)
SELECT stratum, variable, count(numbers) AS n_rows, coalesce(sum(numbers[slot]), 0)::BIGINT AS total,
       total / nullif(n_rows, 0) AS mean, stddev_samp(numbers[slot]) AS sd
FROM lines LEFT JOIN measured USING (stratum)
GROUP BY stratum, variable
