-- Keys held by several rows.
WITH keyed(check_name, key_1, key_2, content) AS (
    SELECT 'bene: duplicate beneficiary-year rows', bene_id, year::VARCHAR, to_json(b)
    FROM stage_beneficiaries b
    UNION ALL SELECT 'inpatient: duplicate claim id + segment', clm_id, segment, to_json(i)
    FROM stage_inpatient i
    UNION ALL SELECT 'outpatient: duplicate claim id + segment', clm_id, segment, to_json(o)
    FROM stage_outpatient o
    UNION ALL SELECT 'pde: duplicate fill id', pde_id, NULL, to_json(f) FROM stage_drug_events f
)
SELECT check_name, key_1, key_2, count(*) - 1 AS n_surplus, count(DISTINCT content) AS n_versions
FROM keyed GROUP BY ALL HAVING n_surplus > 0
