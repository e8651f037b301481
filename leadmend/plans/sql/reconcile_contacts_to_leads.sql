-- Every CRM contact with the number of leads linked to it, and whether a lead fits it.
WITH contact AS (SELECT DISTINCT reference_id, email, owner_id FROM crm_contacts),
usable AS (SELECT lead_id, email FROM lead_records WHERE regexp_matches(email, '[^\s\x{85}\x0B\p{Z}]')),
owned AS (
  SELECT DISTINCT u.email, c.fc_contact_owner_id AS owner_id
  FROM usable u JOIN assessments a USING (lead_id) JOIN client_accounts c USING (client_id)
  WHERE c.fc_contact_owner_id <> 0
),
counted AS (
  SELECT c.*, (SELECT count(*) FROM lead_records l WHERE l.reference_id = c.reference_id AND l.reference_id <> 0) AS leads
  FROM contact c
)
SELECT reference_id, email, owner_id,
       CASE WHEN leads > 0 THEN 'linked'
            WHEN EXISTS (SELECT 1 FROM owned o WHERE o.email = c.email AND o.owner_id = c.owner_id) THEN 'same owner'
            WHEN EXISTS (SELECT 1 FROM usable u WHERE u.email = c.email) THEN 'other owner'
            ELSE 'no lead' END AS state, leads
FROM counted c
