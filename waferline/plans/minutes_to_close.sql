-- Minutes from start to end of every run (fractional seconds counted), -1 without an end.
SELECT id_ AS instance_id,
       CASE WHEN end_ IS NULL THEN -1.0 ELSE (epoch_us(end_) - epoch_us(start_)) / 60000000.0 END AS min_to_close
FROM wf_instance
