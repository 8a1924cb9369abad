-- Every run with its root token's newest leave since the cutoff and its last-update time.
SELECT i.id_ AS instance_id, l.latest_leave, coalesce(i.end_, l.latest_leave) AS last_update
FROM wf_instance i
LEFT JOIN (SELECT token_, max(leave_) AS latest_leave FROM wf_log
           WHERE leave_ >= TIMESTAMP '${cutoff}' GROUP BY token_) l ON l.token_ = i.roottoken_
