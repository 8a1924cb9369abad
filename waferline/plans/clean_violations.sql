-- Violation text with '&nbsp;' as a blank and '<br>' as '; ', every sample row kept.
SELECT instance_id, seq_num, replace(replace(violations, '&nbsp;', ' '), '<br>', '; ') AS violations
FROM spc_sample
