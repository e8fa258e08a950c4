-- The usable fills of antidepressants.
SELECT * FROM usable_fills WHERE drug_class = 'antidepressant'
