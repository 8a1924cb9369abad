-- Top ten process tools by observation runs in each start week; ties by tool name.
WITH pairs AS (
    SELECT DISTINCT i.id_, i.start_, s.exval_07 AS process_tool_name
    FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
    JOIN spc_sample s ON s.instance_id = i.id_
    WHERE d.name_ LIKE 'F10%_Observation%' AND s.exval_07 IS NOT NULL
), counts AS (
    SELECT CAST(w.mfg_year_no AS VARCHAR) || lpad(CAST(w.mfg_ww_no AS VARCHAR), 2, '0') AS ww, p.process_tool_name,
           count(DISTINCT p.id_) AS observations
    FROM pairs p JOIN mfg_week w ON w.mfg_ww_begin_datetime <= p.start_ AND p.start_ < w.mfg_ww_end_datetime
    GROUP BY 1, 2
)
SELECT ww, CAST(rank AS INTEGER) AS rank, process_tool_name, observations FROM (
    SELECT *, row_number() OVER (PARTITION BY ww ORDER BY observations DESC, process_tool_name) AS rank FROM counts
) WHERE rank <= 10
