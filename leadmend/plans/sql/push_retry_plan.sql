-- One new queue row for every lead with a push that failed in transport, and how often those were sent.
WITH failed AS (SELECT * FROM @apply_push_responses WHERE status = 'Request Error'),
sends AS (
  SELECT f.lead_id, count(DISTINCT p.attempt_id) AS attempts
  FROM failed f JOIN push_attempts p ON p.load_id = f.load_id AND p.lead_id = f.lead_id GROUP BY f.lead_id
)
SELECT f.lead_id, f.email, f.reference_id, 'pending' AS status, (SELECT max(load_id) + 1 FROM lead_queue) AS load_id,
       coalesce(s.attempts, 0) AS attempts
FROM failed f LEFT JOIN sends s ON s.lead_id = f.lead_id
QUALIFY row_number() OVER (PARTITION BY f.lead_id ORDER BY f.load_id DESC) = 1
