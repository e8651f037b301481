-- Leads matched by a staged row, with the contact id before and after the update.
SELECT l.lead_id, l.email, l.reference_id AS old_reference_id, s.reference_id AS new_reference_id,
       l.reference_id IS DISTINCT FROM s.reference_id AS changed
FROM lead_records l JOIN (SELECT DISTINCT * FROM @stage_resolved_leads) s ON s.lead_id = l.lead_id AND s.lead_email = l.email
