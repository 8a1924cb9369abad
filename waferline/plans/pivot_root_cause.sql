-- Twelve root-cause and disposition outputs as columns: the greatest value of each name.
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
       max(CASE WHEN parameter_name = 'SQDR' THEN parameter_value END) AS sqdr
FROM output_param
WHERE parameter_name IN ('RC', 'RC_Charting', 'RC_Equip', 'RC_Incoming', 'RC_Metro', 'RC_Process', 'RC_None',
                         'RC_SWR', 'RQDR', 'DQDR', 'CQDR', 'SQDR')
GROUP BY instance_id
