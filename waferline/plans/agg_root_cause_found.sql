-- Completed investigations with RC% outputs: parent, id and whether any RC% value is set.
SELECT s.parent_instance_id, s.instance_id,
       CAST(CASE WHEN count(o.parameter_value) > 0 THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS root_cause_found
FROM instance_status s
JOIN wf_instance i ON i.id_ = s.instance_id
JOIN wf_definition d ON d.id_ = i.processdefinition_
JOIN output_param o ON o.instance_id = s.instance_id AND o.parameter_name LIKE 'RC%'
WHERE s.status = 'C' AND d.name_ LIKE '%Investigation_Modules%'
GROUP BY s.parent_instance_id, s.instance_id
