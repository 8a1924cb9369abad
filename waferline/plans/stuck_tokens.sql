-- Open runs whose root token has not left a node in the stale period before as_of.
WITH last AS (
    SELECT token_, max(leave_) AS last_leave FROM wf_log WHERE leave_ <= TIMESTAMP '${as_of}' GROUP BY token_
)
SELECT i.id_ AS instance_id, d.name_ AS template_name, l.last_leave,
       (epoch_us(TIMESTAMP '${as_of}') - epoch_us(coalesce(l.last_leave, i.start_))) / 86400000000.0 AS idle_days
FROM wf_instance i LEFT JOIN wf_definition d ON d.id_ = i.processdefinition_
LEFT JOIN last l ON l.token_ = i.roottoken_
WHERE i.end_ IS NULL AND i.start_ <= TIMESTAMP '${as_of}'
  AND (l.last_leave IS NULL OR l.last_leave < TIMESTAMP '${stale_before}')
