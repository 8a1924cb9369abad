-- Active diffusion production equipment of one facility, per tool, workstation entry and note.
WITH kept AS (
    SELECT * FROM equipment_snapshot
    WHERE hex(mfg_facility_oid) = '${facility}'
      AND rtrim(equip_status, ' ') = 'ACTIVE'
      AND area IS NOT NULL AND area.mfg_area_id LIKE '%DIFFUSION%'
      AND state IS NOT NULL
      AND len(workstations) > 0
      AND rtrim(equip_type_id, ' ') IS NOT NULL
      AND rtrim(equip_type_id, ' ') NOT IN ('SCRUBBER', 'PUMP', 'CHILLER', 'LSC', 'TAP TEST', 'TRAINING', 'LOADPORT',
                                            'LOADPORTNNC')
      AND rtrim(equip_type_id, ' ') NOT LIKE 'FOUP%' AND rtrim(equip_type_id, ' ') NOT LIKE 'Z%'
), ws AS (
    SELECT k.*, w FROM kept k, unnest(k.workstations) AS u(w)
), notes AS (
    SELECT *, CASE WHEN event_notes IS NULL OR len(event_notes) = 0 THEN [NULL] ELSE event_notes END AS ns FROM ws
)
SELECT rtrim(area.mfg_area_id, ' ') AS mfg_area_id, rtrim(equip_type_id, ' ') AS equip_type_id,
       rtrim(equip_id, ' ') AS equip_id, rtrim(w.ws_name, ' ') AS ws_name,
       CASE WHEN state.semi_state_id = 'UNSCHEDULED_DOWNTIME' THEN 'UNSCHED_DOWN'
            WHEN state.semi_state_id = 'SCHEDULED_DOWNTIME' THEN 'SCHED_DOWN'
            ELSE rtrim(state.semi_state_id, ' ') END AS semi_state_id,
       rtrim(state.equip_state_id, ' ') AS equip_state_id,
       (epoch_us(TIMESTAMP '${state_clock}') - epoch_us(current_equip_state_datetime)) / 3600000000.0 AS hours_in_state,
       CAST(date_diff('day', DATE '1899-12-30', CAST(current_equip_state_datetime AS DATE)) AS INTEGER) AS state_serial_day,
       strftime(current_equip_state_datetime, '%H:%M:%S') AS state_time_of_day,
       rtrim(equip_desc, ' ') AS equip_desc, rtrim(physical_location, ' ') AS physical_location,
       CASE WHEN worker IS NULL OR worker.worker_no IS DISTINCT FROM current_equip_state_emp_no
                 OR worker.username IS NULL
            THEN (CASE WHEN current_equip_state_emp_no = 0 THEN '* AUTO TOOL *'
                       ELSE CAST(current_equip_state_emp_no AS VARCHAR) END)
            WHEN worker.username = '' THEN CAST(current_equip_state_emp_no AS VARCHAR)
            ELSE rtrim(worker.username, ' ') END AS changed_by,
       rtrim(current_equip_state_by_system, ' ') AS current_equip_state_by_system,
       n AS event_note_text
FROM notes, unnest(ns) AS v(n)
