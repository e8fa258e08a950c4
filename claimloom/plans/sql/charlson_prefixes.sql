-- The ICD-9-CM coding of Quan et al. (2005) with Charlson's weights, one row per prefix.
WITH conditions(condition, weight, codes) AS (VALUES
    ('myocardial_infarction', 1, '410 412'),
    ('congestive_heart_failure', 1,
     '39891 40201 40211 40291 40401 40403 40411 40413 40491 40493 4254-4259 428'),
    ('peripheral_vascular', 1, '0930 4373 440 441 4431-4439 4471 5571 5579 V434'),
    ('cerebrovascular', 1, '36234 430-438'),
    ('dementia', 1, '290 2941 3312'),
    ('chronic_pulmonary', 1, '4168 4169 490-505 5064 5081 5088'),
    ('rheumatic', 1, '4465 7100-7104 7140-7142 7148 725'),
    ('peptic_ulcer', 1, '531-534'),
    ('mild_liver', 1,
     '07022 07023 07032 07033 07044 07054 0706 0709 570 571 5733 5734 5738 5739 V427'),
    ('diabetes_uncomplicated', 1, '2500-2503 2508 2509'),
    ('diabetes_complicated', 2, '2504-2507'),
    ('hemiplegia_paraplegia', 2, '3341 342 343 3440-3446 3449'),
    ('renal', 2,
     '40301 40311 40391 40402 40403 40412 40413 40492 40493 582 5830-5837 585 586 5880 V420 V451 V56'),
    ('malignancy', 2, '140-172 174-194 1950-1958 200-208 2386'),
    ('severe_liver', 3, '4560-4562 5722-5728'),
    ('metastatic_tumor', 6, '196-199'),
    ('hiv_aids', 6, '042-044')
), entries AS (
    SELECT condition, weight, string_split(unnest(string_split(codes, ' ')), '-') AS ends
    FROM conditions
), numerals AS (
    SELECT right(n::VARCHAR, 3) AS numeral FROM range(1000, 2000) AS t(n)
    UNION ALL SELECT right(n::VARCHAR, 4) FROM range(10000, 20000) AS t(n)
)
SELECT condition, coalesce(numeral, ends[1]) AS prefix, weight::BIGINT AS weight,
       MAP {'mild_liver': 'severe_liver', 'diabetes_uncomplicated': 'diabetes_complicated',
            'malignancy': 'metastatic_tumor'}[condition] AS severe_form
FROM entries
LEFT JOIN numerals ON length(numeral) = length(ends[2]) AND numeral BETWEEN ends[1] AND ends[2]
