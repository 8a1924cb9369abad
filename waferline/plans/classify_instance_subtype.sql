-- Observation runs subtyped DISPO, FD, QTIME, SPACE_Chronic (level H) or SPACE, first match wins.
WITH lv AS (SELECT processinstance_, max(stringvalue_) AS level FROM wf_variable WHERE name_ = 'Level' GROUP BY 1)
SELECT i.id_ AS instance_id, d.name_ AS template_name, lv.level,
       CASE WHEN instr(d.name_, 'LOTDISPO') > 1 THEN 'DISPO'
            WHEN d.name_ LIKE '%_FD_%' THEN 'FD'
            WHEN d.name_ LIKE '%_QT_%' THEN 'QTIME'
            WHEN lv.level = 'H' THEN 'SPACE_Chronic'
            ELSE 'SPACE' END AS instance_subtype
FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
LEFT JOIN lv ON lv.processinstance_ = i.id_
WHERE d.name_ LIKE 'F10%_Observation%'
