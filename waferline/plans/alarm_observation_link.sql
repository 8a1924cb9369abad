-- Alarms on a run's process tool in the 24 hours before the run started.
WITH pairs AS (
    SELECT DISTINCT i.id_ AS instance_id, i.start_, s.exval_07 AS process_tool_name
    FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
    JOIN spc_sample s ON s.instance_id = i.id_
    WHERE d.name_ LIKE 'F10%_Observation%' AND s.exval_07 IS NOT NULL
)
SELECT p.instance_id, p.process_tool_name, count(DISTINCT a.alarm_id) AS alarms,
       count(DISTINCT a.alarm_id) FILTER (WHERE a.flag_level_id = '1') AS level1_alarms,
       max(a.issue_datetime) AS last_alarm
FROM pairs p JOIN alarm_history a ON a.frame_equip_id = p.process_tool_name
 AND a.issue_datetime >= p.start_ - INTERVAL 24 HOUR AND a.issue_datetime <= p.start_
GROUP BY 1, 2
