-- Load summary: per source table, the rows read, the rows missing a required identifier
-- (quarantined) and the rows written to the curated table.
SELECT 'wf_definition' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE id_ IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (id_ IS NULL)) AS rows_written
FROM wf_definition
UNION ALL
SELECT 'wf_instance' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE id_ IS NULL OR processdefinition_ IS NULL OR roottoken_ IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (id_ IS NULL OR processdefinition_ IS NULL OR roottoken_ IS NULL)) AS rows_written
FROM wf_instance
UNION ALL
SELECT 'wf_token' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE id_ IS NULL OR processinstance_ IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (id_ IS NULL OR processinstance_ IS NULL)) AS rows_written
FROM wf_token
UNION ALL
SELECT 'wf_log' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE id_ IS NULL OR token_ IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (id_ IS NULL OR token_ IS NULL)) AS rows_written
FROM wf_log
UNION ALL
SELECT 'wf_variable' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE id_ IS NULL OR processinstance_ IS NULL OR name_ IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (id_ IS NULL OR processinstance_ IS NULL OR name_ IS NULL)) AS rows_written
FROM wf_variable
UNION ALL
SELECT 'instance_status' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE instance_id IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (instance_id IS NULL)) AS rows_written
FROM instance_status
UNION ALL
SELECT 'output_param' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE instance_id IS NULL OR parameter_name IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (instance_id IS NULL OR parameter_name IS NULL)) AS rows_written
FROM output_param
UNION ALL
SELECT 'spc_sample' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE instance_id IS NULL OR seq_num IS NULL OR ch_id IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (instance_id IS NULL OR seq_num IS NULL OR ch_id IS NULL)) AS rows_written
FROM spc_sample
UNION ALL
SELECT 'spc_channel' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE ch_id IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (ch_id IS NULL)) AS rows_written
FROM spc_channel
UNION ALL
SELECT 'mfg_week' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE mfg_ww_seq_no IS NULL OR mfg_ww_begin_datetime IS NULL OR mfg_ww_end_datetime IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (mfg_ww_seq_no IS NULL OR mfg_ww_begin_datetime IS NULL OR mfg_ww_end_datetime IS NULL)) AS rows_written
FROM mfg_week
UNION ALL
SELECT 'equipment_snapshot' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE equip_oid IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (equip_oid IS NULL)) AS rows_written
FROM equipment_snapshot
UNION ALL
SELECT 'alarm_history' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE alarm_id IS NULL OR issue_datetime IS NULL) AS rows_quarantined,
       count(*) FILTER (WHERE NOT (alarm_id IS NULL OR issue_datetime IS NULL)) AS rows_written
FROM alarm_history
