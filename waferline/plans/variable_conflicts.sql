-- (run, variable name) groups with two or more distinct non-NULL values.
SELECT processinstance_, name_, count(DISTINCT stringvalue_) AS distinct_values,
       min(stringvalue_) AS least_value, max(stringvalue_) AS greatest_value
FROM wf_variable GROUP BY processinstance_, name_
HAVING count(DISTINCT stringvalue_) >= 2
