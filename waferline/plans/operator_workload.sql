-- Completed observations per operator (each distinct operator of a run) and their mean minutes to close.
WITH runs AS (
    SELECT i.id_, i.start_, i.end_
    FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
    JOIN instance_status s ON s.instance_id = i.id_ AND s.status = 'C'
    WHERE d.name_ LIKE 'F10%_Observation%'
), ops AS (
    SELECT DISTINCT processinstance_, stringvalue_ AS operator FROM wf_variable
    WHERE name_ = 'operator' AND stringvalue_ IS NOT NULL
)
SELECT coalesce(o.operator, 'Not Assigned') AS operator, count(DISTINCT r.id_) AS completed,
       avg((epoch_us(r.end_) - epoch_us(r.start_)) / 60000000.0) AS avg_min_to_close
FROM runs r LEFT JOIN ops o ON o.processinstance_ = r.id_
GROUP BY 1
