-- Full outer match of workflow runs with the status table.
SELECT coalesce(i.id_, s.instance_id) AS instance_id, i.id_ IS NOT NULL AS in_workflow,
       s.instance_id IS NOT NULL AS in_status, s.status, s.parent_instance_id, i.start_, i.end_
FROM wf_instance i FULL OUTER JOIN instance_status s ON s.instance_id = i.id_
