-- The numbers and report labels of the standard checks.
SELECT generate_subscripts(labels, 1)::INTEGER AS rule_no, unnest(labels) AS check_name
FROM (SELECT [
    'bene: duplicate beneficiary-year rows',
    'bene: unparseable or missing birth date',
    'bene: implausible age (<0 or >110 on Jan 1 of file year)',
    'bene: coverage months outside 0-12',
    'bene: record in a year after death',
    'inpatient: duplicate claim id + segment',
    'inpatient: missing or unparseable claim start date',
    'inpatient: claim end before start',
    'inpatient: claim after beneficiary death',
    'inpatient: beneficiary missing from summary file',
    'inpatient: claim year without Part A coverage',
    'outpatient: missing or unparseable claim start date',
    'outpatient: claim end before start',
    'pde: missing or unparseable fill date',
    'pde: days supply missing, zero, or > 365',
    'pde: fill after beneficiary death',
    'pde: fill in a year without Part D coverage'
] AS labels)
