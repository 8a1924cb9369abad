-- Who last changed each tool's state: username, employee number or the automatic-tool label.
WITH w AS (
    SELECT equip_oid, current_equip_state_emp_no AS e,
           CASE WHEN worker IS NOT NULL AND worker.worker_no = current_equip_state_emp_no THEN worker.username END AS u
    FROM equipment_snapshot
)
SELECT equip_oid,
       CASE WHEN u IS NULL THEN (CASE WHEN e = 0 THEN '* AUTO TOOL *' ELSE CAST(e AS VARCHAR) END)
            WHEN u = '' THEN CAST(e AS VARCHAR)
            ELSE rtrim(u, ' ') END AS changed_by
FROM w
