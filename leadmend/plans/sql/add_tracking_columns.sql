-- Clean rows with reference_id 0 second and NULL status last.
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
)
SELECT * FROM tracked
