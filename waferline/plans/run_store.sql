-- Rows and runs of each table that describes a run, and the runs that the run table lacks.
WITH ids AS (
    SELECT 'wf_instance' AS table_name, id_ AS run FROM wf_instance
    UNION ALL SELECT 'spc_sample', instance_id FROM spc_sample
    UNION ALL SELECT 'wf_variable', processinstance_ FROM wf_variable
    UNION ALL SELECT 'instance_status', instance_id FROM instance_status
    UNION ALL SELECT 'output_param', instance_id FROM output_param
)
SELECT table_name, count(*) AS row_count, count(DISTINCT run) AS runs,
       count(DISTINCT run) FILTER (WHERE run NOT IN (SELECT id_ FROM wf_instance)) AS unknown_runs
FROM ids GROUP BY 1
