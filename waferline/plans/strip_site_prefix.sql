-- Greatest eCAP_Area value per run and the area name after its site prefix.
SELECT processinstance_, ecap_area,
       CASE WHEN instr(ecap_area, ' ') = 0 THEN ecap_area
            ELSE ltrim(substr(ecap_area, instr(ecap_area, ' ')), ' ') END AS area
FROM (SELECT processinstance_, max(stringvalue_) AS ecap_area FROM wf_variable
      WHERE name_ = 'eCAP_Area' AND stringvalue_ IS NOT NULL GROUP BY 1)
