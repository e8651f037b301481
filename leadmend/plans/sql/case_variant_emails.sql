-- E-mails equal up to case and outer spaces, spelled in several ways.
SELECT lower(trim(email)) AS email_key, count(DISTINCT email) AS variants, count(*) AS leads
FROM lead_records
WHERE email IS NOT NULL AND lower(trim(email)) <> ''
GROUP BY lower(trim(email))
HAVING count(DISTINCT email) >= 2
