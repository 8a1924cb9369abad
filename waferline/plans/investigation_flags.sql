-- Root-cause text and nineteen 1.00/0.00 flags per investigation with any of the twenty outputs.
WITH p AS (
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
    FROM output_param
    WHERE parameter_name IN ('RC', 'RC_Charting', 'RC_Equip', 'RC_Incoming', 'RC_Metro', 'RC_Process', 'RC_None',
                             'RC_SWR', 'RQDR', 'DQDR', 'CQDR', 'SQDR', 'Charting_Visit', 'Equip_Visit',
                             'Incoming_Visit', 'Metro_Visit', 'Process_Visit', 'SWR_Visit', 'Bypass_Metric',
                             'Bypass_Metro_Metric')
    GROUP BY instance_id
)
SELECT instance_id, coalesce(rc, 'No Root Cause Found') AS rc,
       CAST(CASE WHEN rc_charting = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS rc_charting,
       CAST(CASE WHEN rc_equip = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS rc_equip,
       CAST(CASE WHEN rc_incoming = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS rc_incoming,
       CAST(CASE WHEN rc_metro = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS rc_metro,
       CAST(CASE WHEN rc_process = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS rc_process,
       CAST(CASE WHEN rc_none = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS rc_none,
       CAST(CASE WHEN rc_swr = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS rc_swr,
       CAST(CASE WHEN rqdr = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS rqdr,
       CAST(CASE WHEN dqdr = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS dqdr,
       CAST(CASE WHEN cqdr = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS cqdr,
       CAST(CASE WHEN sqdr = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS sqdr,
       CAST(CASE WHEN charting_visit = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS charting_visit,
       CAST(CASE WHEN equip_visit = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS equip_visit,
       CAST(CASE WHEN incoming_visit = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS incoming_visit,
       CAST(CASE WHEN metro_visit = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS metro_visit,
       CAST(CASE WHEN process_visit = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS process_visit,
       CAST(CASE WHEN swr_visit = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS swr_visit,
       CAST(CASE WHEN bypass_metric = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS bypass_metric,
       CAST(CASE WHEN bypass_metro_metric = 'true' THEN 1 ELSE 0 END AS DECIMAL(3, 2)) AS bypass_metro_metric
FROM p
