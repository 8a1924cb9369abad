-- Sessions of alarms per tool with no gap over ten minutes, of at least five distinct alarms.
WITH once AS (
    SELECT DISTINCT alarm_id, frame_equip_id, issue_datetime, substr(default_text, 1, 7) AS code
    FROM alarm_history WHERE frame_equip_id IS NOT NULL
), marks AS (
    SELECT *, CASE WHEN lag(issue_datetime) OVER w IS NULL
                     OR issue_datetime - lag(issue_datetime) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS starts
    FROM once WINDOW w AS (PARTITION BY frame_equip_id ORDER BY issue_datetime, alarm_id)
), sessions AS (
    SELECT *, sum(starts) OVER (PARTITION BY frame_equip_id ORDER BY issue_datetime, alarm_id) AS sid FROM marks
)
SELECT frame_equip_id, min(issue_datetime) AS session_start, max(issue_datetime) AS session_end,
       count(*) AS alarms, count(DISTINCT code) AS codes
FROM sessions GROUP BY frame_equip_id, sid HAVING count(*) >= 5
