-- First 10,000 pending queue rows in (load_id, lead_id) order.
WITH batch AS (
  SELECT * FROM lead_queue WHERE status = 'pending' ORDER BY load_id, lead_id LIMIT 10000
)
SELECT * FROM batch
