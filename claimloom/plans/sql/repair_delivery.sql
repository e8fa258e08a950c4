-- Every distinct value of the four tables, with what it is mended to.
WITH cells AS (
    SELECT table_name, column_name, old_value, count(*) AS n_rows FROM (
        SELECT 'inpatient_claims' AS table_name, * FROM inpatient_claims
        UNION ALL BY NAME SELECT 'outpatient_claims' AS table_name, * FROM outpatient_claims
        UNION ALL BY NAME SELECT 'carrier_claims' AS table_name, * FROM carrier_claims
        UNION ALL BY NAME SELECT 'drug_events' AS table_name, * FROM drug_events
    ) UNPIVOT (old_value FOR column_name IN (COLUMNS('_dt$|^icd9_dgns_cd_\d+$|^desynpuf_id$|^prod_srvc_id$')))
    GROUP BY ALL
), tidied AS (
    SELECT *, translate(trim(old_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy,
           CASE WHEN tidy LIKE '____-__-__' THEN tidy[1:4] || tidy[6:7] || tidy[9:10]
                WHEN tidy LIKE '__/__/____' THEN tidy[7:10] || tidy[1:2] || tidy[4:5] END AS compact,
           CASE column_name WHEN 'desynpuf_id' THEN 'person' WHEN 'prod_srvc_id' THEN 'drug'
                ELSE if(column_name ^@ 'icd9', 'diagnosis', 'date') END AS rule
    FROM cells
), mended AS (
    SELECT *, CASE
        WHEN rule = 'person' AND old_value NOT IN (SELECT bene_id FROM listed_people)
             AND tidy IN (SELECT bene_id FROM listed_people) THEN tidy
        WHEN rule = 'date' AND as_date(compact) IS NOT NULL THEN compact
        WHEN rule = 'diagnosis' AND replace(tidy, '.', '') SIMILAR TO '[0-9]{3,5}|V[0-9]{2,4}|E[0-9]{3,4}'
             THEN replace(tidy, '.', '')
        WHEN rule = 'drug' AND old_value SIMILAR TO '[0-9]{1,10}' AND old_value NOT IN (SELECT ndc FROM drug_products)
             AND lpad(old_value, 11, '0') IN (SELECT ndc FROM drug_products) THEN lpad(old_value, 11, '0')
        END AS new_value
    FROM tidied
)
SELECT table_name, column_name, old_value, new_value, rule, n_rows FROM mended WHERE new_value != old_value
