-- Claims, once per broken rule.
WITH broken AS (
    SELECT c.*, unnest([
        if(from_dt IS NULL, 7, NULL), if(from_dt > thru_dt, 8, NULL),
        if(died_on < from_dt, 9, NULL), if(p.bene_id IS NULL, 10, NULL)
    ]) AS rule_no
    FROM stage_inpatient c LEFT JOIN listed_people p ON p.bene_id = c.bene_id
    UNION ALL BY NAME
    SELECT c.*, 11 AS rule_no FROM stage_inpatient c JOIN stage_beneficiaries USING (bene_id)
    WHERE year = year(from_dt) AND part_a_months = 0
    UNION ALL BY NAME
    SELECT *, unnest([if(from_dt IS NULL, 12, NULL), if(from_dt > thru_dt, 13, NULL)]) AS rule_no
    FROM stage_outpatient
)
SELECT rule_no, check_name, bene_id, clm_id, segment, from_dt
FROM broken JOIN quality_rules USING (rule_no)
