-- Sequences of two or three alarm codes in the day before an observation and in the day before that.
WITH pairs AS (
    SELECT DISTINCT i.id_ AS run, i.start_, s.exval_07 AS tool
    FROM wf_instance i JOIN wf_definition d ON d.id_ = i.processdefinition_ JOIN spc_sample s ON s.instance_id = i.id_
    WHERE d.name_ LIKE 'F10%_Observation%' AND s.exval_07 IS NOT NULL
), seen AS (
    SELECT DISTINCT p.run, p.tool, a.issue_datetime >= p.start_ - INTERVAL 24 HOUR AS is_case, substr(a.default_text, 1, 7) AS code, a.issue_datetime AS issued
    FROM pairs p JOIN alarm_history a ON a.frame_equip_id = p.tool
     AND a.issue_datetime >= p.start_ - INTERVAL 48 HOUR AND a.issue_datetime <= p.start_
    WHERE a.default_text IS NOT NULL
), ends AS (
    SELECT run, tool, is_case, code, min(issued) AS earliest, max(issued) AS latest FROM seen GROUP BY ALL
), held AS (
    SELECT a.run, a.tool, a.is_case, a.code AS code_1, b.code AS code_2, NULL AS code_3
    FROM ends a JOIN ends b ON b.run = a.run AND b.tool = a.tool AND b.is_case = a.is_case AND b.latest > a.earliest
    UNION
    SELECT a.run, a.tool, a.is_case, a.code, b.code, c.code
    FROM ends a JOIN seen b ON b.run = a.run AND b.tool = a.tool AND b.is_case = a.is_case AND b.issued > a.earliest
    JOIN ends c ON c.run = a.run AND c.tool = a.tool AND c.is_case = a.is_case AND c.latest > b.issued
), counted AS (
    SELECT code_1, code_2, code_3, count(*) FILTER (WHERE is_case) AS case_pairs, count(*) FILTER (WHERE NOT is_case) AS control_pairs
    FROM held GROUP BY 1, 2, 3
)
SELECT *, case_pairs / CAST(nullif(control_pairs, 0) AS DOUBLE) AS lift FROM counted WHERE case_pairs >= 5
