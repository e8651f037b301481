-- Requested e-mails that match no lead.
SELECT lead_email, count(*) AS list_rows
FROM lead_email_list e
WHERE lead_email IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM lead_records l WHERE l.email = e.lead_email)
GROUP BY lead_email
