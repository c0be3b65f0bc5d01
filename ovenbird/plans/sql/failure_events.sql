-- failure_events
SELECT * FROM fe
