-- Distinct lots each tool alarmed on per issue day (exact counts).
WITH l AS (
    SELECT CAST(issue_datetime AS DATE) AS day, frame_equip_id,
           CASE WHEN instr(issue_details, 'Lot ID') > 0 THEN substr(issue_details, instr(issue_details, 'Lot ID') + 8, 11)
           END AS lot_id
    FROM alarm_history
)
SELECT day, frame_equip_id, count(DISTINCT lot_id) AS est_lots FROM l WHERE lot_id IS NOT NULL GROUP BY 1, 2
