-- Tools per area and recoded state over the whole snapshot; NULLs form their own groups.
SELECT rtrim(area.mfg_area_id, ' ') AS mfg_area_id,
       CASE WHEN state IS NULL THEN NULL
            WHEN state.semi_state_id = 'UNSCHEDULED_DOWNTIME' THEN 'UNSCHED_DOWN'
            WHEN state.semi_state_id = 'SCHEDULED_DOWNTIME' THEN 'SCHED_DOWN'
            ELSE rtrim(state.semi_state_id, ' ') END AS semi_state_id,
       count(*) AS tools, count(*) FILTER (WHERE rtrim(equip_status, ' ') = 'ACTIVE') AS active_tools
FROM equipment_snapshot GROUP BY 1, 2
