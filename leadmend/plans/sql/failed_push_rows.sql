-- Queue rows whose push failed.
SELECT * FROM lead_queue WHERE status IN ('Error', 'Request Error')
