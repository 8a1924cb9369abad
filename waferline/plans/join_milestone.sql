-- Each time a run's root token left its own template's Investigation_Start node.
WITH nodes AS (
    SELECT d.id_ AS template_id, n.id_ AS node_id
    FROM wf_definition d, unnest(d.nodes) AS u(n)
    WHERE n.name_ = 'Investigation_Start'
)
SELECT i.id_ AS instance_id, g.leave_ AS investigation_start_time
FROM wf_instance i
JOIN wf_log g ON g.token_ = i.roottoken_
JOIN nodes n ON n.node_id = g.node_ AND n.template_id = i.processdefinition_
