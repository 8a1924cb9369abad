-- Each alarm storm and the first productive moment of its tool from the last alarm on.
WITH storms AS (${sql_alarm_storm_sessions}), up AS (
    SELECT rtrim(equip_id, ' ') AS tool, state_begin_datetime AS b, coalesce(state_end_datetime, TIMESTAMP '9999-12-31') AS e
    FROM equipment_state_history WHERE rtrim(semi_state_id, ' ') = 'PRODUCTIVE'
), found AS (
    SELECT s.frame_equip_id, s.session_start, s.session_end, s.alarms, min(CASE WHEN u.b IS NOT NULL THEN greatest(u.b, s.session_end) END) AS recovered_at
    FROM storms s LEFT JOIN up u ON u.tool = rtrim(s.frame_equip_id, ' ') AND u.b < u.e AND u.e > s.session_end
    GROUP BY s.frame_equip_id, s.session_start, s.session_end, s.alarms
)
SELECT *, date_diff('microsecond', session_start, recovered_at) / 60000000.0 AS minutes_to_recovery FROM found
