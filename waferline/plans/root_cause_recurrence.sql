-- Closed cases per root cause, and those whose tool and channel raised another observation within 56 days.
WITH runs AS (
    SELECT i.id_, i.start_, i.end_ FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
    WHERE d.name_ LIKE 'F10%_Observation%'
), cases AS (
    SELECT DISTINCT r.id_, r.end_, o.parameter_value AS root_cause
    FROM runs r JOIN instance_status s ON s.instance_id = r.id_ AND s.status = 'C'
    JOIN (${sql_agg_root_cause_found}) f ON f.parent_instance_id = r.id_
    JOIN output_param o ON o.instance_id = f.instance_id AND o.parameter_name = 'RC' AND o.parameter_value IS NOT NULL
    WHERE r.end_ IS NOT NULL
), places AS (
    SELECT DISTINCT instance_id, ch_id, exval_07 FROM spc_sample WHERE exval_07 IS NOT NULL
), again AS (
    SELECT DISTINCT c.id_ FROM cases c JOIN places p ON p.instance_id = c.id_
    JOIN places q ON q.ch_id = p.ch_id AND q.exval_07 = p.exval_07 AND q.instance_id <> p.instance_id
    JOIN runs r ON r.id_ = q.instance_id AND r.start_ > c.end_ AND r.start_ <= c.end_ + INTERVAL 56 DAY
)
SELECT root_cause, count(*) AS cases, count(a.id_) AS recurred, count(a.id_) / CAST(count(*) AS DOUBLE) AS recurrence_rate
FROM cases c LEFT JOIN again a ON a.id_ = c.id_ GROUP BY root_cause
