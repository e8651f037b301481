-- Open rows take the outcome that the contact snapshot gives their e-mail and owner.
WITH matches AS (
  SELECT email, owner_id, count(DISTINCT reference_id) AS contacts, min(reference_id) AS contact_id
  FROM crm_contacts GROUP BY email, owner_id
),
tracked AS (
  SELECT *, reference_id = 0 AND coalesce(status, '') = '' AS open FROM @reset_failed_lookups
)
SELECT t.lead_id, CASE WHEN t.open AND m.contacts = 1 THEN m.contact_id ELSE t.reference_id END AS reference_id,
       t.lead_email, t.client_id, t.client_name, t.client_email, t.fc_contact_owner_id,
       CASE WHEN NOT t.open THEN t.status WHEN m.contacts IS NULL THEN 'No data found'
            WHEN m.contacts = 1 THEN 'Success' ELSE 'Multiple results' END AS status,
       t.open AS looked_up
FROM tracked t LEFT JOIN matches m ON m.email = t.lead_email AND m.owner_id = t.fc_contact_owner_id
