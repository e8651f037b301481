-- One-row funnel of stage counts.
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
),
snap_filled AS (
  SELECT t.lead_id,
         CASE WHEN t.reference_id = 0 AND coalesce(t.status, '') = '' AND o.status = 'Success'
              THEN o.reference_id ELSE t.reference_id END AS reference_id,
         t.lead_email, t.client_id, t.client_name, t.client_email, t.fc_contact_owner_id,
         CASE WHEN t.reference_id = 0 AND coalesce(t.status, '') = '' AND o.status IS NOT NULL
              THEN o.status ELSE t.status END AS status
  FROM tracked t
  LEFT JOIN outcomes o ON o.lead_email = t.lead_email AND o.fc_contact_owner_id = t.fc_contact_owner_id
),
staged AS (
  SELECT DISTINCT lead_id, lead_email, reference_id FROM snap_filled WHERE status = 'Success'
), linked AS (
  SELECT l.lead_id, l.email,
         CASE WHEN s.lead_id IS NOT NULL THEN s.reference_id ELSE l.reference_id END AS reference_id,
         l.first_name, l.last_name, l.created_at
  FROM lead_records l
  LEFT JOIN staged s ON s.lead_id = l.lead_id AND s.lead_email = l.email
)
SELECT
  (SELECT count(DISTINCT lead_email) FROM lead_email_list) AS listed_emails,
  (SELECT count(*) FROM lead_records
    WHERE email IN (SELECT lead_email FROM lead_email_list WHERE lead_email IS NOT NULL)) AS matched_leads,
  (SELECT count(*) FROM labelled) AS extract_rows,
  (SELECT count(*) FROM labelled WHERE split = 'clean') AS clean_rows,
  (SELECT count(*) FROM labelled WHERE split = 'duplicate') AS duplicate_rows,
  (SELECT count(*) FROM labelled WHERE split = 'ownerless') AS ownerless_rows,
  (SELECT count(*) FROM snap_filled WHERE status = 'Success') AS resolved_rows,
  (SELECT count(*) FROM linked WHERE reference_id IS NOT NULL) AS linked_leads
