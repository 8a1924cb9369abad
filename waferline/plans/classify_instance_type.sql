-- Observation runs classified RDA (has a Level value), DISPO (LOTDISPO past position 1) or SPACE.
SELECT i.id_ AS instance_id, d.name_ AS template_name,
       CASE WHEN i.id_ IN (SELECT processinstance_ FROM wf_variable WHERE name_ = 'Level' AND stringvalue_ IS NOT NULL)
            THEN 'RDA'
            WHEN instr(d.name_, 'LOTDISPO') > 1 THEN 'DISPO'
            ELSE 'SPACE' END AS instance_type
FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
WHERE d.name_ LIKE 'F10%_Observation%'
