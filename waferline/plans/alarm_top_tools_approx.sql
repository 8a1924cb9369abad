-- Top twenty tools per issue day by distinct alarms (exact counts; ties by tool id).
WITH c AS (
    SELECT CAST(issue_datetime AS DATE) AS day, frame_equip_id, count(DISTINCT alarm_id) AS est_alarms
    FROM alarm_history WHERE frame_equip_id IS NOT NULL GROUP BY 1, 2
)
SELECT day, CAST(rank AS INTEGER) AS rank, frame_equip_id, est_alarms FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY est_alarms DESC, frame_equip_id) AS rank FROM c
) WHERE rank <= 20
