-- Non-NULL values per split and extract column, 18 rows.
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
)
SELECT s.split, c.column_name,
       CAST(coalesce(sum(CASE c.column_name
         WHEN 'lead_id' THEN CAST(l.lead_id IS NOT NULL AS INTEGER)
         WHEN 'lead_email' THEN CAST(l.lead_email IS NOT NULL AS INTEGER)
         WHEN 'client_id' THEN CAST(l.client_id IS NOT NULL AS INTEGER)
         WHEN 'client_name' THEN CAST(l.client_name IS NOT NULL AS INTEGER)
         WHEN 'client_email' THEN CAST(l.client_email IS NOT NULL AS INTEGER)
         WHEN 'fc_contact_owner_id' THEN CAST(l.fc_contact_owner_id IS NOT NULL AS INTEGER) END), 0) AS BIGINT) AS non_null
FROM (VALUES ('clean'), ('duplicate'), ('ownerless')) s(split)
CROSS JOIN (VALUES ('lead_id'), ('lead_email'), ('client_id'), ('client_name'), ('client_email'),
                   ('fc_contact_owner_id')) c(column_name)
LEFT JOIN labelled l ON l.split = s.split
GROUP BY s.split, c.column_name
