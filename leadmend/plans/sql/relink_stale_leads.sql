-- Leads whose stored contact is gone, with the contacts found by e-mail and the owners of their clients.
WITH stale AS (
  SELECT lead_id, email, reference_id AS old_reference_id FROM lead_records
  WHERE reference_id <> 0 AND reference_id NOT IN (SELECT reference_id FROM crm_contacts)
),
found AS (
  SELECT s.lead_id, count(DISTINCT k.reference_id) AS contacts, min(k.reference_id) AS contact_id
  FROM stale s
  JOIN assessments a ON a.lead_id = s.lead_id
  JOIN client_accounts c ON c.client_id = a.client_id AND c.fc_contact_owner_id <> 0
  JOIN crm_contacts k ON k.email = s.email AND k.owner_id = c.fc_contact_owner_id
  GROUP BY s.lead_id
)
SELECT s.lead_id, s.old_reference_id, CASE WHEN f.contacts = 1 THEN f.contact_id END AS reference_id,
       CASE WHEN f.contacts IS NULL THEN 'No data found' WHEN f.contacts = 1 THEN 'Success' ELSE 'Multiple results' END AS status
FROM stale s LEFT JOIN found f ON f.lead_id = s.lead_id
