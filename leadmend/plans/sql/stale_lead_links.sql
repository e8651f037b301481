-- Linked leads whose contact id is absent from the snapshot.
SELECT lead_id, email, reference_id FROM lead_records l
WHERE reference_id IS NOT NULL AND reference_id <> 0
  AND NOT EXISTS (SELECT 1 FROM crm_contacts c WHERE c.reference_id = l.reference_id)
