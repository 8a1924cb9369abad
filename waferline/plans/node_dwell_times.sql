-- Visits, mean and maximum dwell in minutes per workflow node, every node-leave row counted.
WITH nodes AS (
    SELECT n.id_ AS node_id, n.name_ AS node_name, d.id_ AS template_id FROM wf_definition d, unnest(d.nodes) AS u(n)
)
SELECT g.node_ AS node_id, n.node_name, n.template_id, count(*) AS visits,
       avg((epoch_us(g.leave_) - epoch_us(g.enter_)) / 60000000.0) AS avg_minutes,
       max((epoch_us(g.leave_) - epoch_us(g.enter_)) / 60000000.0) AS max_minutes
FROM wf_log g LEFT JOIN nodes n ON n.node_id = g.node_
WHERE g.class_ = 'N' AND g.node_ IS NOT NULL AND g.leave_ IS NOT NULL
GROUP BY g.node_, n.node_name, n.template_id
