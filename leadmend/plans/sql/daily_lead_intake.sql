-- Leads created per UTC day.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS leads,
       count(*) FILTER (WHERE email IS NOT NULL AND trim(email) <> '') AS with_email,
       count(reference_id) AS linked
FROM lead_records GROUP BY 1
