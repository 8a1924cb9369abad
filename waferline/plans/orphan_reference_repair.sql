-- Unknown tool ids and the known ones at edit distance 1, comparing all pairs.
WITH known AS (SELECT DISTINCT rtrim(equip_id, ' ') AS id FROM equipment_snapshot WHERE rtrim(equip_id, ' ') <> ''),
orphans AS (
    SELECT rtrim(id, ' ') AS orphan_id, count(*) AS row_count FROM (
        SELECT exval_07 AS id FROM spc_sample UNION ALL SELECT frame_equip_id FROM alarm_history
        UNION ALL SELECT stringvalue_ FROM wf_variable WHERE name_ = 'Tool'
    ) WHERE rtrim(id, ' ') <> '' AND rtrim(id, ' ') NOT IN (SELECT id FROM known) GROUP BY 1
)
SELECT orphan_id, id AS proposed_id, count(id) OVER (PARTITION BY orphan_id) AS candidates, row_count
FROM orphans LEFT JOIN known ON levenshtein(orphan_id, id) = 1
