-- Whole days in the current state divided by 24, rounded half away from zero to one decimal.
SELECT equip_oid,
       CAST(round(CAST(trunc((epoch_us(TIMESTAMP '${as_of}') - epoch_us(current_equip_state_datetime)) / 86400000000.0)
                       AS DECIMAL(20, 0)) / 24, 1) AS DOUBLE) AS legacy_hours
FROM equipment_snapshot
