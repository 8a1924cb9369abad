-- Minutes from start to the first investigation and from there to close, per observation run.
WITH nodes AS (
    SELECT d.id_ AS template_id, n.id_ AS node_id
    FROM wf_definition d, unnest(d.nodes) AS u(n) WHERE n.name_ = 'Investigation_Start'
), firsts AS (
    SELECT i.id_, min(g.leave_) AS first_investigation_start
    FROM wf_instance i
    JOIN wf_log g ON g.token_ = i.roottoken_
    JOIN nodes n ON n.node_id = g.node_ AND n.template_id = i.processdefinition_
    WHERE g.leave_ IS NOT NULL GROUP BY i.id_
)
SELECT i.id_ AS instance_id, f.first_investigation_start,
       (epoch_us(f.first_investigation_start) - epoch_us(i.start_)) / 60000000.0 AS minutes_to_investigation,
       (epoch_us(i.end_) - epoch_us(f.first_investigation_start)) / 60000000.0 AS minutes_investigating
FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
JOIN firsts f ON f.id_ = i.id_
WHERE d.name_ LIKE 'F10%_Observation%'
