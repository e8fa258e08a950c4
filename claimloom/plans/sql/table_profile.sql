-- The size of the staged data.
WITH counted(line_no, item) AS (
    VALUES (1, 'beneficiary-years'), (2, 'unique beneficiaries'), (3, 'inpatient claims'),
           (4, 'outpatient claims'), (5, 'drug events (Part D fills)'),
           (6, 'diagnosis codes (long format)'), (7, 'beneficiaries who died 2008-2010')
), tallies(line) AS (
    SELECT 1 FROM stage_beneficiaries
    UNION ALL SELECT 2 FROM listed_people
    UNION ALL SELECT 3 FROM inpatient_claims
    UNION ALL SELECT 4 FROM outpatient_claims
    UNION ALL SELECT 5 FROM drug_events
    UNION ALL SELECT 6 FROM claim_diagnoses
    UNION ALL SELECT 7 FROM listed_people WHERE died_on IS NOT NULL
)
SELECT line_no, item, count(line) AS n FROM counted LEFT JOIN tallies ON line = line_no GROUP BY ALL
