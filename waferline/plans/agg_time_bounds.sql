-- Earliest and latest last-update time of observation runs with a status row and a non-test sample.
WITH runs AS (
    SELECT i.id_, i.roottoken_, i.end_
    FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_
    WHERE d.name_ LIKE 'F10%_Observation%'
      AND i.id_ IN (SELECT instance_id FROM instance_status)
      AND i.id_ IN (SELECT instance_id FROM spc_sample WHERE exval_00 IS NULL OR exval_00 <> 'ECAP')
), latest AS (
    SELECT token_, max(leave_) AS latest_leave FROM wf_log
    WHERE leave_ >= TIMESTAMP '${cutoff}' GROUP BY token_
)
SELECT min(coalesce(r.end_, l.latest_leave)) AS min_update, max(coalesce(r.end_, l.latest_leave)) AS max_update
FROM runs r LEFT JOIN latest l ON l.token_ = r.roottoken_
