-- The merged alarm table: each alarm once, re-deliveries being identical copies of one row.
SELECT DISTINCT alarm_id, ws_group_name, frame_equip_id, mfg_area_id, flag_level_id, default_text, issue_details,
       issue_datetime, loaded_at
FROM alarm_history
