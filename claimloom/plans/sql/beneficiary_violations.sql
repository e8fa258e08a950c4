-- Summary rows, once per broken rule.
SELECT rule_no, check_name, bene_id, year
FROM (
    SELECT bene_id, year, unnest([
        if(birth_dt IS NULL, 2, NULL),
        if(year(birth_dt) > year OR year(birth_dt) < year - 110, 3, NULL),
        if(least(part_a_months, part_d_months) < 0 OR greatest(part_a_months, part_d_months) > 12,
           4, NULL),
        if(year(died_on) < year, 5, NULL)
    ]) AS rule_no
    FROM stage_beneficiaries LEFT JOIN listed_people USING (bene_id)
) JOIN quality_rules USING (rule_no)
