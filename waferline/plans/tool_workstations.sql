-- Workstation of each frame tool (characters 9-10 of the id are '00') among the equipment rows.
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
      AND substr(rtrim(equip_id, ' '), 9, 2) = '00'
), ws AS (
    SELECT k.*, w FROM kept k, unnest(k.workstations) AS u(w)
), notes AS (
    SELECT *, CASE WHEN event_notes IS NULL OR len(event_notes) = 0 THEN [NULL] ELSE event_notes END AS ns FROM ws
)
SELECT rtrim(equip_id, ' ') AS equip_id, rtrim(w.ws_name, ' ') AS workstation
FROM notes, unnest(ns) AS v(n)
