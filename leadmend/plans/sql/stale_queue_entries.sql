-- Pending rows whose contact id no longer matches the lead.
SELECT q.load_id, q.lead_id, q.reference_id AS queued_reference_id,
       l.reference_id AS current_reference_id
FROM lead_queue q LEFT JOIN lead_records l ON l.lead_id = q.lead_id
WHERE q.status = 'pending' AND (l.lead_id IS NULL OR l.reference_id IS DISTINCT FROM q.reference_id)
