-- Linked leads whose contact lacks the nurture flag.
WITH latest_contacts AS (
  SELECT reference_id, email, owner_id, first_name, last_name, lead_nurture, modified_at FROM (
    SELECT *, row_number() OVER (
             PARTITION BY reference_id
             ORDER BY modified_at DESC, email DESC NULLS LAST, owner_id DESC NULLS LAST,
                      first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                      lead_nurture DESC NULLS LAST) AS rn
    FROM crm_contacts
  ) WHERE rn = 1
)
SELECT l.lead_id, l.reference_id, c.lead_nurture
FROM lead_records l JOIN latest_contacts c ON c.reference_id = l.reference_id
WHERE l.reference_id IS NOT NULL AND l.reference_id <> 0 AND c.lead_nurture IS DISTINCT FROM 'Yes'
