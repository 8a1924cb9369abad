-- Seven run variables as columns: the greatest text value of each name per run.
SELECT processinstance_,
       max(CASE WHEN name_ = 'eCAP_Area' THEN stringvalue_ END) AS ecap_area,
       max(CASE WHEN name_ = 'Level' THEN stringvalue_ END) AS level,
       max(CASE WHEN name_ = 'Area' THEN stringvalue_ END) AS area,
       max(CASE WHEN name_ = 'Step' THEN stringvalue_ END) AS step,
       max(CASE WHEN name_ = 'Tool' THEN stringvalue_ END) AS tool,
       max(CASE WHEN name_ = 'DTSString' THEN stringvalue_ END) AS dts_string,
       max(CASE WHEN name_ = 'Remeasure' THEN stringvalue_ END) AS remeasure
FROM wf_variable
WHERE name_ IN ('eCAP_Area', 'Level', 'Area', 'Step', 'Tool', 'DTSString', 'Remeasure')
GROUP BY processinstance_
