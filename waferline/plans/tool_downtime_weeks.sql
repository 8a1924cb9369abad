-- Hours of each tool in each state per work week, and the observations that began on it in those hours.
WITH stays AS (
    SELECT rtrim(equip_id, ' ') AS equip_id,
           CASE rtrim(semi_state_id, ' ') WHEN 'UNSCHEDULED_DOWNTIME' THEN 'UNSCHED_DOWN'
               WHEN 'SCHEDULED_DOWNTIME' THEN 'SCHED_DOWN' ELSE rtrim(semi_state_id, ' ') END AS state,
           state_begin_datetime AS b, coalesce(state_end_datetime, TIMESTAMP '${as_of}') AS e
    FROM equipment_state_history
), parts AS (
    SELECT equip_id, mfg_ww_seq_no, state, greatest(b, mfg_ww_begin_datetime) AS b, least(e, mfg_ww_end_datetime) AS e
    FROM stays JOIN mfg_week ON b < e AND b < mfg_ww_end_datetime AND mfg_ww_begin_datetime < e
), runs AS (
    SELECT DISTINCT i.id_, i.start_, rtrim(s.exval_07, ' ') AS tool
    FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_ AND d.name_ LIKE 'F10%_Observation%'
    JOIN spc_sample s ON s.instance_id = i.id_
), hours AS (
    SELECT equip_id, mfg_ww_seq_no, state, sum(date_diff('microsecond', b, e)) / 3600000000.0 AS hours FROM parts GROUP BY ALL
), observed AS (
    SELECT equip_id, mfg_ww_seq_no, state, count(DISTINCT id_) AS n
    FROM parts JOIN runs ON tool = equip_id AND b <= start_ AND start_ < e GROUP BY ALL
)
SELECT h.equip_id, h.mfg_ww_seq_no, h.state, h.hours, coalesce(o.n, 0) AS observations
FROM hours h LEFT JOIN observed o
    ON o.equip_id = h.equip_id AND o.mfg_ww_seq_no = h.mfg_ww_seq_no AND o.state IS NOT DISTINCT FROM h.state
