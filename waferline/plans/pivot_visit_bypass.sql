-- Six visit and two bypass-metric outputs as columns: the greatest value of each name.
SELECT instance_id,
       max(CASE WHEN parameter_name = 'Charting_Visit' THEN parameter_value END) AS charting_visit,
       max(CASE WHEN parameter_name = 'Equip_Visit' THEN parameter_value END) AS equip_visit,
       max(CASE WHEN parameter_name = 'Incoming_Visit' THEN parameter_value END) AS incoming_visit,
       max(CASE WHEN parameter_name = 'Metro_Visit' THEN parameter_value END) AS metro_visit,
       max(CASE WHEN parameter_name = 'Process_Visit' THEN parameter_value END) AS process_visit,
       max(CASE WHEN parameter_name = 'SWR_Visit' THEN parameter_value END) AS swr_visit,
       max(CASE WHEN parameter_name = 'Bypass_Metric' THEN parameter_value END) AS bypass_metric,
       max(CASE WHEN parameter_name = 'Bypass_Metro_Metric' THEN parameter_value END) AS bypass_metro_metric
FROM output_param
WHERE parameter_name IN ('Charting_Visit', 'Equip_Visit', 'Incoming_Visit', 'Metro_Visit', 'Process_Visit',
                         'SWR_Visit', 'Bypass_Metric', 'Bypass_Metro_Metric')
GROUP BY instance_id
