-- Requested leads lost by the inner joins, with the reason.
SELECT r.lead_id, r.email,
       CASE WHEN NOT EXISTS (SELECT 1 FROM assessments a WHERE a.lead_id = r.lead_id) THEN 'no assessment'
            ELSE 'no client' END AS reason
FROM lead_records r
WHERE r.email IN (SELECT lead_email FROM lead_email_list WHERE lead_email IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM assessments a JOIN client_accounts c ON c.client_id = a.client_id
                  WHERE a.lead_id = r.lead_id)
