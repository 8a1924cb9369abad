-- Runs per template and variant: the root token's ordered node path, consecutive repeats collapsed.
WITH nodes AS (
    SELECT n.id_ AS node_id, n.name_ AS node_name FROM wf_definition d, unnest(d.nodes) AS u(n)
), steps AS (
    SELECT g.token_, g.leave_, g.id_, g.node_, coalesce(n.node_name, '?') AS name,
           lag(g.node_) OVER (PARTITION BY g.token_ ORDER BY g.leave_, g.id_) AS prev
    FROM wf_log g LEFT JOIN nodes n ON n.node_id = g.node_
    WHERE g.class_ = 'N' AND g.node_ IS NOT NULL AND g.leave_ IS NOT NULL
      AND g.token_ IN (SELECT roottoken_ FROM wf_instance)
), paths AS (
    SELECT token_, string_agg(name, '>' ORDER BY leave_, id_) AS path
    FROM steps WHERE prev IS NULL OR prev <> node_ GROUP BY token_
)
SELECT d.name_ AS template_name, coalesce(p.path, '') AS variant, count(*) AS runs
FROM wf_instance i LEFT JOIN wf_definition d ON d.id_ = i.processdefinition_
LEFT JOIN paths p ON p.token_ = i.roottoken_
GROUP BY 1, 2
