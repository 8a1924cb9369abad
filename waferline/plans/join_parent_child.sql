-- Every run with each of its qualifying child investigations and their pivoted outputs.
WITH kids AS (
    SELECT s.parent_instance_id, s.instance_id,
           CAST(CASE WHEN count(o.parameter_value) > 0 THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS root_cause_found
    FROM instance_status s
    JOIN wf_instance i ON i.id_ = s.instance_id
    JOIN wf_definition d ON d.id_ = i.processdefinition_
    JOIN output_param o ON o.instance_id = s.instance_id AND o.parameter_name LIKE 'RC%'
    WHERE s.status = 'C' AND d.name_ LIKE '%Investigation_Modules%'
    GROUP BY s.parent_instance_id, s.instance_id
), outs AS (
    SELECT instance_id,
           max(CASE WHEN parameter_name = 'RC' THEN parameter_value END) AS rc,
           max(CASE WHEN parameter_name = 'RC_Charting' THEN parameter_value END) AS rc_charting,
           max(CASE WHEN parameter_name = 'RC_Equip' THEN parameter_value END) AS rc_equip,
           max(CASE WHEN parameter_name = 'RC_Incoming' THEN parameter_value END) AS rc_incoming,
           max(CASE WHEN parameter_name = 'RC_Metro' THEN parameter_value END) AS rc_metro,
           max(CASE WHEN parameter_name = 'RC_Process' THEN parameter_value END) AS rc_process,
           max(CASE WHEN parameter_name = 'RC_None' THEN parameter_value END) AS rc_none,
           max(CASE WHEN parameter_name = 'RC_SWR' THEN parameter_value END) AS rc_swr,
           max(CASE WHEN parameter_name = 'RQDR' THEN parameter_value END) AS rqdr,
           max(CASE WHEN parameter_name = 'DQDR' THEN parameter_value END) AS dqdr,
           max(CASE WHEN parameter_name = 'CQDR' THEN parameter_value END) AS cqdr,
           max(CASE WHEN parameter_name = 'SQDR' THEN parameter_value END) AS sqdr,
           max(CASE WHEN parameter_name = 'Charting_Visit' THEN parameter_value END) AS charting_visit,
           max(CASE WHEN parameter_name = 'Equip_Visit' THEN parameter_value END) AS equip_visit,
           max(CASE WHEN parameter_name = 'Incoming_Visit' THEN parameter_value END) AS incoming_visit,
           max(CASE WHEN parameter_name = 'Metro_Visit' THEN parameter_value END) AS metro_visit,
           max(CASE WHEN parameter_name = 'Process_Visit' THEN parameter_value END) AS process_visit,
           max(CASE WHEN parameter_name = 'SWR_Visit' THEN parameter_value END) AS swr_visit,
           max(CASE WHEN parameter_name = 'Bypass_Metric' THEN parameter_value END) AS bypass_metric,
           max(CASE WHEN parameter_name = 'Bypass_Metro_Metric' THEN parameter_value END) AS bypass_metro_metric
    FROM output_param GROUP BY instance_id
)
SELECT i.id_ AS instance_id, k.instance_id AS child_instance_id, k.root_cause_found,
       o.rc, o.rc_charting, o.rc_equip, o.rc_incoming, o.rc_metro, o.rc_process, o.rc_none, o.rc_swr,
       o.rqdr, o.dqdr, o.cqdr, o.sqdr, o.charting_visit, o.equip_visit, o.incoming_visit, o.metro_visit,
       o.process_visit, o.swr_visit, o.bypass_metric, o.bypass_metro_metric
FROM wf_instance i
LEFT JOIN kids k ON k.parent_instance_id = i.id_
LEFT JOIN outs o ON o.instance_id = k.instance_id
