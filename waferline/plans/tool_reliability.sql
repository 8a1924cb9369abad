-- Failures of each tool (unscheduled stays that overlap or touch are one), hours down and productive, and their means.
WITH stays AS (
    SELECT rtrim(equip_id, ' ') AS equip_id, rtrim(semi_state_id, ' ') AS state, state_begin_datetime AS b,
           coalesce(state_end_datetime, TIMESTAMP '${as_of}') AS e
    FROM equipment_state_history WHERE state_begin_datetime < coalesce(state_end_datetime, TIMESTAMP '${as_of}')
), marks AS (
    SELECT *, max(e) OVER (PARTITION BY equip_id, state ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM stays
), numbered AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR b > reach THEN 1 ELSE 0 END)
        OVER (PARTITION BY equip_id, state ORDER BY b, e ROWS UNBOUNDED PRECEDING) AS span
    FROM marks
), spans AS (
    SELECT equip_id, state, date_diff('microsecond', min(b), max(e)) / 3600000000.0 AS hours
    FROM numbered GROUP BY equip_id, state, span
), totals AS (
    SELECT equip_id, count(CASE WHEN state = 'UNSCHEDULED_DOWNTIME' THEN 1 END) AS failures,
           coalesce(sum(CASE WHEN state = 'UNSCHEDULED_DOWNTIME' THEN hours END), 0) AS down_hours,
           coalesce(sum(CASE WHEN state = 'PRODUCTIVE' THEN hours END), 0) AS productive_hours
    FROM spans GROUP BY equip_id
)
SELECT *, productive_hours / nullif(failures, 0) AS mtbf_hours, down_hours / nullif(failures, 0) AS mttr_hours FROM totals
