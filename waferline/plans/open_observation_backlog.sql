-- Observation runs open at as_of per template and age bucket.
WITH runs AS (
    SELECT d.name_ AS template_name, i.start_, TIMESTAMP '${as_of}' - i.start_ AS age
    FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
    WHERE d.name_ LIKE 'F10%_Observation%' AND i.end_ IS NULL AND i.start_ <= TIMESTAMP '${as_of}'
)
SELECT template_name,
       CASE WHEN age < INTERVAL 1 DAY THEN '<1d' WHEN age < INTERVAL 7 DAY THEN '1-7d'
            WHEN age < INTERVAL 28 DAY THEN '7-28d' ELSE '>=28d' END AS age_bucket,
       count(*) AS open_runs, min(start_) AS oldest_start
FROM runs GROUP BY 1, 2
