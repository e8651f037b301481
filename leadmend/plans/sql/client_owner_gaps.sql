-- Clients without an owner and their extract rows.
WITH extract AS (
  SELECT l.lead_id, l.email AS lead_email, a.client_id, c.name AS client_name,
         c.email AS client_email, COALESCE(c.fc_contact_owner_id, 0) AS fc_contact_owner_id
  FROM lead_records l
  JOIN assessments a ON a.lead_id = l.lead_id
  JOIN client_accounts c ON c.client_id = a.client_id
  WHERE l.email IN (SELECT lead_email FROM lead_email_list WHERE lead_email IS NOT NULL)
)
SELECT c.client_id, c.name, c.fc_contact_owner_id, CAST(coalesce(e.n, 0) AS BIGINT) AS extract_rows
FROM client_accounts c
LEFT JOIN (SELECT client_id, count(*) AS n FROM extract GROUP BY client_id) e ON e.client_id = c.client_id
WHERE c.fc_contact_owner_id IS NULL OR c.fc_contact_owner_id = 0
