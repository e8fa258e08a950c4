-- Services and amounts per person and year on file.
SELECT y.bene_id, year, count(*) FILTER (source = 'inpatient') AS n_inpatient,
       count(*) FILTER (source = 'outpatient') AS n_outpatient,
       count(*) FILTER (source = 'pde') AS n_fills,
       coalesce(sum(amount) FILTER (source = 'inpatient'), 0) AS inpatient_paid,
       coalesce(sum(amount) FILTER (source = 'outpatient'), 0) AS outpatient_paid,
       coalesce(sum(amount) FILTER (source = 'pde'), 0) AS drug_cost,
       inpatient_paid + outpatient_paid + drug_cost AS total_amount
FROM listed_years y LEFT JOIN distinct_services s ON s.bene_id = y.bene_id AND year(day) = year
GROUP BY y.bene_id, year
