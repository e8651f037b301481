-- Leads of duplicate e-mails, with the contacts found under any owner of the e-mail.
WITH duplicates AS (SELECT * FROM @extract_and_clean_leads WHERE split = 'duplicate'),
found AS (
  SELECT d.lead_email, count(DISTINCT k.reference_id) AS contacts, min(k.reference_id) AS contact_id
  FROM duplicates d JOIN crm_contacts k ON k.email = d.lead_email AND k.owner_id = d.fc_contact_owner_id
  WHERE d.fc_contact_owner_id <> 0 GROUP BY d.lead_email
)
SELECT d.lead_id, d.lead_email, CASE WHEN f.contacts = 1 THEN f.contact_id END AS reference_id,
       CASE WHEN f.contacts IS NULL THEN 'No data found' WHEN f.contacts = 1 THEN 'Success' ELSE 'Multiple results' END AS status
FROM (SELECT DISTINCT lead_id, lead_email FROM duplicates) d LEFT JOIN found f ON f.lead_email = d.lead_email
