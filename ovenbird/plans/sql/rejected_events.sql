-- rejected_events
SELECT DISTINCT event_id, ts, source, detail_type, detail, reason FROM ev_checked WHERE reason IS NOT NULL
