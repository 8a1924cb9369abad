-- Rows, first and last time of each day of the workflow log and the alarm feed.
SELECT 'wf_log' AS table_name, CAST(leave_ AS DATE) AS day, count(*) AS row_count, min(leave_) AS first_time, max(leave_) AS last_time
FROM wf_log GROUP BY ALL
UNION ALL
SELECT 'alarm_history', CAST(issue_datetime AS DATE), count(*), min(issue_datetime), max(issue_datetime)
FROM alarm_history GROUP BY ALL
