-- One row per tool and workstation entry (one NULL entry for a tool without entries).
WITH tools AS (
    SELECT *, CASE WHEN workstations IS NULL OR len(workstations) = 0 THEN [NULL] ELSE workstations END AS ws
    FROM equipment_snapshot
)
SELECT equip_oid, equip_id, equip_type_id, equip_status, mfg_facility_oid, current_equip_state_datetime,
       current_equip_state_emp_no, area.mfg_area_id AS mfg_area_id, state.semi_state_id AS semi_state_id,
       state.equip_state_id AS equip_state_id, worker.username AS username, w.ws_oid AS ws_oid, w.ws_name AS ws_name,
       CAST(coalesce(len(event_notes), 0) AS INTEGER) AS note_count
FROM tools, unnest(ws) AS u(w)
