-- Weeks that are empty, overlap the next week or leave a gap before it.
WITH o AS (
    SELECT mfg_ww_seq_no, mfg_ww_begin_datetime AS b, mfg_ww_end_datetime AS e,
           lead(mfg_ww_begin_datetime) OVER w AS nb, lead(mfg_ww_seq_no) OVER w AS ns
    FROM mfg_week WINDOW w AS (ORDER BY mfg_ww_begin_datetime, mfg_ww_seq_no)
)
SELECT mfg_ww_seq_no, 'empty' AS problem, CAST(NULL AS BIGINT) AS next_seq_no FROM o WHERE e <= b
UNION ALL SELECT mfg_ww_seq_no, 'overlap', ns FROM o WHERE nb < e
UNION ALL SELECT mfg_ww_seq_no, 'gap', ns FROM o WHERE nb > e
