-- One current row per contact id.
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
SELECT * FROM latest_contacts
