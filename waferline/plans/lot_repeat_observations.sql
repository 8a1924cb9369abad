-- Lots that triggered two or more observation runs, with their start span and tool count.
WITH rows_ AS (
    SELECT i.id_, i.start_, s.exval_12 AS lot_id, s.exval_07 AS tool
    FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
    JOIN spc_sample s ON s.instance_id = i.id_
    WHERE d.name_ LIKE 'F10%_Observation%' AND s.exval_12 IS NOT NULL
)
SELECT lot_id, count(DISTINCT id_) AS runs, min(start_) AS first_start, max(start_) AS last_start,
       count(DISTINCT tool) AS tools
FROM rows_ GROUP BY lot_id HAVING count(DISTINCT id_) >= 2
