-- Kaplan-Meier estimate of each observation template's time to complete.
WITH runs AS (
    SELECT d.name_ AS template_name, coalesce(s.status = 'C', false) AS done, i.end_,
           date_diff('microsecond', i.start_, least(i.end_, TIMESTAMP '${as_of}')) / 60e6 AS minutes
    FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
    LEFT JOIN instance_status s ON s.instance_id = i.id_
    WHERE d.name_ LIKE 'F10%_Observation%'
), times AS (
    SELECT template_name, minutes, count(*) AS runs,
           count(*) FILTER (WHERE done AND end_ <= TIMESTAMP '${as_of}') AS completed
    FROM runs WHERE minutes >= 0 AND NOT (done AND end_ IS NULL) GROUP BY 1, 2
), risk AS (
    SELECT *, sum(runs) OVER (PARTITION BY template_name ORDER BY minutes DESC) AS at_risk FROM times
), estimate AS (
    SELECT *, product(1 - completed / at_risk) OVER (PARTITION BY template_name ORDER BY minutes) AS open_share FROM risk
)
SELECT template_name, CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(completed) AS BIGINT) AS completed,
       min(minutes) FILTER (WHERE completed > 0 AND open_share <= 0.5 + 1e-9) AS p50_minutes,
       1 - coalesce(min(open_share) FILTER (WHERE minutes <= 43200), 1) AS completed_30d
FROM estimate GROUP BY 1
