-- Summary flags against the same year's diagnoses.
WITH flags AS (
    SELECT bene_id, year,
           unnest(['cc_depression', 'cc_diabetes', 'cc_chf', 'cc_copd', 'cc_alzheimers']) AS flag,
           unnest([cc_depression, cc_diabetes, cc_chf, cc_copd, cc_alzheimers]) AS said,
           unnest(['depression', 'diabetes_', 'congestive_heart_failure', 'chronic_pulmonary',
                   'dementia']) AS evidence
    FROM stage_beneficiaries WHERE bene_id IS NOT NULL
), units AS (
    SELECT bene_id, year, flag, max(said) AS said, bool_or(condition ^@ evidence) IS TRUE AS seen
    FROM flags LEFT JOIN condition_days USING (bene_id, year)
    GROUP BY bene_id, year, flag
)
SELECT year, flag, count(*) FILTER (said AND seen) AS n_both,
       count(*) FILTER (said AND NOT seen) AS n_flag_only,
       count(*) FILTER (seen AND NOT said) AS n_claims_only,
       count(*) FILTER (NOT seen AND NOT said) AS n_neither, count(*) - count(said) AS n_unknown,
       n_both / nullif(n_both + n_claims_only, 0) AS confirmed_share
FROM units GROUP BY year, flag
