-- Tools active in at least three of the four weeks ending at each week they are active in.
WITH active AS (
    SELECT DISTINCT s.exval_07 AS process_tool_name, w.mfg_ww_seq_no
    FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
    JOIN spc_sample s ON s.instance_id = i.id_
    JOIN mfg_week w ON w.mfg_ww_begin_datetime <= i.start_ AND i.start_ < w.mfg_ww_end_datetime
    WHERE d.name_ LIKE 'F10%_Observation%' AND s.exval_07 IS NOT NULL
)
SELECT a.process_tool_name, a.mfg_ww_seq_no, CAST(count(*) AS INTEGER) AS weeks_active
FROM active a JOIN active b ON b.process_tool_name = a.process_tool_name
 AND b.mfg_ww_seq_no BETWEEN a.mfg_ww_seq_no - 3 AND a.mfg_ww_seq_no
GROUP BY 1, 2 HAVING count(*) >= 3
