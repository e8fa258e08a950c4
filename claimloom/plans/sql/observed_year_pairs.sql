-- Each person's enrollment in a year and the year before, from all pairs of their rows.
SELECT b.bene_id, b.year,
       bool_or([a.part_a_months, a.part_b_months, b.part_a_months, b.part_b_months]
               = [12, 12, 12, 12]) AS medical_cover,
       bool_or([a.part_a_months, a.part_b_months, a.part_d_months,
                b.part_a_months, b.part_b_months, b.part_d_months]
               = [12, 12, 12, 12, 12, 12]) AS drug_cover,
       max(greatest(a.hmo_months, b.hmo_months)) IS NOT DISTINCT FROM 0 AS no_managed_care
FROM stage_beneficiaries a JOIN stage_beneficiaries b ON a.bene_id = b.bene_id AND a.year + 1 = b.year
GROUP BY ALL
