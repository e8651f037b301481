-- Rows of the current batch with no logged update reply.
WITH batch AS (
  SELECT * FROM lead_queue WHERE status = 'pending' ORDER BY load_id, lead_id LIMIT 10000
)
SELECT * FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM update_responses u WHERE u.load_id = b.load_id AND u.lead_id = b.lead_id)
