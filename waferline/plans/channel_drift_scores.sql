-- Exponentially weighted means of each channel's points, one point after the other.
WITH RECURSIVE points AS (
    SELECT s.ch_id, s.instance_id, i.start_, avg(s.sample_value) AS value
    FROM (SELECT DISTINCT * FROM spc_sample) s JOIN wf_instance i ON i.id_ = s.instance_id
    WHERE isfinite(s.sample_value)
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ch_id ORDER BY start_, instance_id) AS point_no,
           avg(value) OVER (PARTITION BY ch_id) AS mean,
           CASE WHEN min(value) OVER (PARTITION BY ch_id) < max(value) OVER (PARTITION BY ch_id)
                THEN stddev_samp(value) OVER (PARTITION BY ch_id) END AS spread
    FROM points
), steps AS (
    SELECT *, 0.2 * value + 0.8 * mean AS ewma FROM numbered WHERE point_no = 1
    UNION ALL
    SELECT n.*, 0.2 * n.value + 0.8 * s.ewma FROM steps s JOIN numbered n ON n.ch_id = s.ch_id AND n.point_no = s.point_no + 1
)
SELECT ch_id, instance_id, point_no, value, ewma,
       (ewma - mean) / (spread * sqrt(0.2 / 1.8 * (1 - pow(0.8, 2 * point_no)))) AS score
FROM steps
