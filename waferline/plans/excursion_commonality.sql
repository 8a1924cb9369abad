-- Combinations of tool, recipe, step and position against root causes, by the hypergeometric tail.
WITH cases AS (
    SELECT DISTINCT r.id_ AS run, o.parameter_value AS root_cause
    FROM wf_instance r JOIN wf_definition d ON d.id_ = r.processdefinition_
    JOIN instance_status s ON s.instance_id = r.id_ AND s.status = 'C'
    JOIN (${sql_agg_root_cause_found}) f ON f.parent_instance_id = r.id_
    JOIN output_param o ON o.instance_id = f.instance_id AND o.parameter_name = 'RC' AND o.parameter_value IS NOT NULL
    WHERE r.end_ IS NOT NULL AND d.name_ LIKE 'F10%_Observation%'
), masks AS (SELECT range AS m FROM range(1, 16)), has AS (
    SELECT DISTINCT s.instance_id AS run, m, CASE WHEN m & 1 > 0 THEN exval_07 END AS tool, CASE WHEN m & 2 > 0 THEN exval_10 END AS recipe,
           CASE WHEN m & 4 > 0 THEN exval_06 END AS step, CASE WHEN m & 8 > 0 THEN exval_11 END AS position
    FROM spc_sample s, masks
    WHERE s.instance_id IN (SELECT run FROM cases) AND (m & 1 = 0 OR exval_07 IS NOT NULL) AND (m & 2 = 0 OR exval_10 IS NOT NULL)
      AND (m & 4 = 0 OR exval_06 IS NOT NULL) AND (m & 8 = 0 OR exval_11 IS NOT NULL)
), sized AS (
    SELECT m, tool, recipe, step, position, count(*) AS combination_runs FROM has GROUP BY ALL HAVING count(*) >= 5
), causes AS (SELECT root_cause, count(*) AS cause_runs FROM cases GROUP BY 1),
found AS (
    SELECT c.root_cause, s.*, k.cause_runs, count(*) AS common_runs, (SELECT count(DISTINCT run) FROM cases) AS n
    FROM sized s JOIN has h ON h.m = s.m AND h.tool IS NOT DISTINCT FROM s.tool AND h.recipe IS NOT DISTINCT FROM s.recipe
     AND h.step IS NOT DISTINCT FROM s.step AND h.position IS NOT DISTINCT FROM s.position
    JOIN cases c ON c.run = h.run JOIN causes k ON k.root_cause = c.root_cause GROUP BY ALL
), tails AS (
    SELECT *, list_sum(list_transform(range(common_runs, least(cause_runs, combination_runs) + 1), lambda i:
        CASE WHEN combination_runs - i > n - cause_runs THEN 0 ELSE exp(
            lgamma(cause_runs + 1) - lgamma(i + 1) - lgamma(cause_runs - i + 1)
            + lgamma(n - cause_runs + 1) - lgamma(combination_runs - i + 1) - lgamma(n - cause_runs - combination_runs + i + 1)
            - lgamma(n + 1) + lgamma(combination_runs + 1) + lgamma(n - combination_runs + 1)) END)) AS p_value
    FROM found
)
SELECT root_cause, tool, recipe, step, position, cause_runs, combination_runs, common_runs, p_value,
       least(1, p_value * (SELECT count(*) FROM causes) * (SELECT count(*) FROM sized)) AS p_adjusted
FROM tails
