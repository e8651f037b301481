-- 10,000 consecutive queue rows from the first pending one.
WITH start AS (
  SELECT load_id, lead_id FROM lead_queue WHERE status = 'pending' ORDER BY load_id, lead_id LIMIT 1
)
SELECT q.* FROM lead_queue q, start s
WHERE q.load_id > s.load_id OR (q.load_id = s.load_id AND q.lead_id >= s.lead_id)
ORDER BY q.load_id, q.lead_id
LIMIT 10000
