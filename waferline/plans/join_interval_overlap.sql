-- Work weeks overlapping the span of observation last-update times (inclusive at both ends).
WITH runs AS (
    SELECT i.id_, i.roottoken_, i.end_
    FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
    WHERE d.name_ LIKE 'F10%_Observation%'
      AND i.id_ IN (SELECT instance_id FROM instance_status)
      AND i.id_ IN (SELECT instance_id FROM spc_sample WHERE exval_00 IS NULL OR exval_00 <> 'ECAP')
), latest AS (
    SELECT token_, max(leave_) AS latest_leave FROM wf_log
    WHERE leave_ >= TIMESTAMP '${cutoff}' GROUP BY token_
), bounds AS (
    SELECT min(coalesce(r.end_, l.latest_leave)) AS lo, max(coalesce(r.end_, l.latest_leave)) AS hi
    FROM runs r LEFT JOIN latest l ON l.token_ = r.roottoken_
)
SELECT w.mfg_ww_seq_no, w.mfg_year_no, w.mfg_ww_no, w.mfg_month_no, w.mfg_ww_begin_datetime, w.mfg_ww_end_datetime
FROM mfg_week w, bounds b
WHERE w.mfg_ww_end_datetime >= b.lo AND w.mfg_ww_begin_datetime <= b.hi
