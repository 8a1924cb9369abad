-- Alarms issued in the hour before as_of (as_of - 1 h < issue time <= as_of).
SELECT * FROM alarm_history
WHERE issue_datetime > TIMESTAMP '${alarm_from}' AND issue_datetime <= TIMESTAMP '${as_of}'
