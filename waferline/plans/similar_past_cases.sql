-- The five latest closed cases with a root cause on the process tool and step of each open observation.
WITH runs AS (
    SELECT i.id_, i.end_ FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
    WHERE d.name_ LIKE 'F10%_Observation%'
), past AS (
    SELECT r.id_, r.end_, max(o.parameter_value) AS root_cause
    FROM runs r JOIN instance_status s ON s.instance_id = r.id_ AND s.status = 'C'
    JOIN (${sql_agg_root_cause_found}) f ON f.parent_instance_id = r.id_
    JOIN output_param o ON o.instance_id = f.instance_id AND o.parameter_name = 'RC' AND o.parameter_value IS NOT NULL
    WHERE r.end_ IS NOT NULL GROUP BY r.id_, r.end_
), pairs AS (
    SELECT DISTINCT r.id_ AS instance_id, p.id_ AS past_instance_id, p.end_ AS past_end, p.root_cause AS past_root_cause
    FROM runs r JOIN spc_sample a ON a.instance_id = r.id_
    JOIN spc_sample b ON b.exval_07 = a.exval_07 AND b.exval_06 = a.exval_06
    JOIN past p ON p.id_ = b.instance_id WHERE r.end_ IS NULL
)
SELECT instance_id, row_number() OVER w AS rank, past_instance_id, past_end, past_root_cause
FROM pairs WINDOW w AS (PARTITION BY instance_id ORDER BY past_end DESC, past_instance_id DESC) QUALIFY rank <= 5
