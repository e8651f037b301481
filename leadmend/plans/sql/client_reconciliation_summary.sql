-- Per client: split counts and resolved clean rows.
WITH extract AS (
  SELECT l.lead_id, l.email AS lead_email, a.client_id, c.name AS client_name,
         c.email AS client_email, COALESCE(c.fc_contact_owner_id, 0) AS fc_contact_owner_id
  FROM lead_records l
  JOIN assessments a ON a.lead_id = l.lead_id
  JOIN client_accounts c ON c.client_id = a.client_id
  WHERE l.email IN (SELECT lead_email FROM lead_email_list WHERE lead_email IS NOT NULL)
),
labelled AS (
  SELECT *,
         CASE WHEN count(*) OVER (PARTITION BY lead_email) > 1 THEN 'duplicate'
              WHEN fc_contact_owner_id = 0 THEN 'ownerless'
              ELSE 'clean' END AS split
  FROM extract
),
tracked AS (
  SELECT lead_id, CAST(0 AS BIGINT) AS reference_id, lead_email, client_id, client_name,
         client_email, fc_contact_owner_id, CAST(NULL AS VARCHAR) AS status
  FROM labelled WHERE split = 'clean'
),
outcomes AS (
  SELECT k.lead_email, k.fc_contact_owner_id,
         CASE WHEN count(DISTINCT c.reference_id) = 1 THEN min(c.reference_id) END AS reference_id,
         CASE count(DISTINCT c.reference_id) WHEN 0 THEN 'No data found' WHEN 1 THEN 'Success'
              ELSE 'Multiple results' END AS status
  FROM (SELECT DISTINCT lead_email, fc_contact_owner_id FROM tracked) k
  LEFT JOIN crm_contacts c ON c.email = k.lead_email AND c.owner_id = k.fc_contact_owner_id
  GROUP BY k.lead_email, k.fc_contact_owner_id
)
SELECT l.client_id, count(*) AS extract_rows,
       count(*) FILTER (WHERE l.split = 'clean') AS clean_rows,
       count(*) FILTER (WHERE l.split = 'duplicate') AS duplicate_rows,
       count(*) FILTER (WHERE l.split = 'ownerless') AS ownerless_rows,
       count(*) FILTER (WHERE l.split = 'clean' AND o.status = 'Success') AS resolved_rows
FROM labelled l
LEFT JOIN outcomes o ON o.lead_email = l.lead_email AND o.fc_contact_owner_id = l.fc_contact_owner_id
GROUP BY l.client_id
