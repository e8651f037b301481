-- The queue with every linked lead appended as a new pending load.
SELECT lead_id, email, reference_id, status, load_id FROM lead_queue
UNION ALL
SELECT lead_id, email, reference_id, 'pending' AS status,
       (SELECT coalesce(max(load_id), 0) + 1 FROM lead_queue) AS load_id
FROM lead_records WHERE reference_id IS NOT NULL
