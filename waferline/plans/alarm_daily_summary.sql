-- Per issue day, tool and code: distinct alarms, late ones and re-delivered copies.
SELECT CAST(issue_datetime AS DATE) AS day, frame_equip_id, substr(default_text, 1, 7) AS alarm_code,
       count(DISTINCT alarm_id) AS alarms,
       count(DISTINCT alarm_id) FILTER (WHERE loaded_at - issue_datetime > INTERVAL 1 HOUR) AS late_alarms,
       count(*) - count(DISTINCT alarm_id) AS redelivered
FROM alarm_history GROUP BY 1, 2, 3
