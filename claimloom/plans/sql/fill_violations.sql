-- Fills, once per broken rule.
WITH broken AS (
    SELECT f.*, unnest([
        if(fill_dt IS NULL, 14, NULL), if(days_supply BETWEEN 1 AND 365, NULL, 15),
        if(died_on < fill_dt, 16, NULL)
    ]) AS rule_no
    FROM stage_drug_events f LEFT JOIN listed_people USING (bene_id)
    UNION ALL
    SELECT f.*, 17 FROM stage_drug_events f JOIN stage_beneficiaries USING (bene_id)
    WHERE year = year(fill_dt) AND part_d_months = 0
)
SELECT rule_no, check_name, bene_id, pde_id, fill_dt, days_supply
FROM broken JOIN quality_rules USING (rule_no)
