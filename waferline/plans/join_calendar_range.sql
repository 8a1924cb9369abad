-- Every run labelled with each work week containing its start (half-open weeks).
SELECT i.id_ AS instance_id, w.mfg_ww_seq_no, CAST(w.mfg_year_no AS VARCHAR) || lpad(CAST(w.mfg_ww_no AS VARCHAR), 2, '0') AS ww
FROM wf_instance i
JOIN mfg_week w ON w.mfg_ww_begin_datetime <= i.start_ AND i.start_ < w.mfg_ww_end_datetime
