-- Count, mean and maximum minutes to close of completed observations per start week and area.
WITH areas AS (
    SELECT processinstance_,
           upper(trim(CASE WHEN instr(v, ' ') = 0 THEN v ELSE ltrim(substr(v, instr(v, ' ')), ' ') END, ' ')) AS area
    FROM (SELECT processinstance_, max(stringvalue_) AS v FROM wf_variable
          WHERE name_ = 'eCAP_Area' AND stringvalue_ IS NOT NULL GROUP BY 1)
), runs AS (
    SELECT i.id_, i.start_, (epoch_us(i.end_) - epoch_us(i.start_)) / 60000000.0 AS minutes, a.area
    FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
    JOIN instance_status s ON s.instance_id = i.id_ AND s.status = 'C'
    LEFT JOIN areas a ON a.processinstance_ = i.id_
    WHERE d.name_ LIKE 'F10%_Observation%' AND i.end_ IS NOT NULL
)
SELECT CAST(w.mfg_year_no AS VARCHAR) || lpad(CAST(w.mfg_ww_no AS VARCHAR), 2, '0') AS ww, r.area,
       count(*) AS closed, avg(r.minutes) AS avg_minutes, max(r.minutes) AS max_minutes
FROM runs r JOIN mfg_week w ON w.mfg_ww_begin_datetime <= r.start_ AND r.start_ < w.mfg_ww_end_datetime
GROUP BY 1, 2
