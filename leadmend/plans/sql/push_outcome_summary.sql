-- Queue rows per load and status.
SELECT load_id, status, count(*) AS rows FROM lead_queue GROUP BY load_id, status
