-- Assessment rows pointing at a missing lead or client.
SELECT a.assessment_id, a.lead_id, a.client_id,
       l.lead_id IS NULL AS missing_lead, c.client_id IS NULL AS missing_client
FROM assessments a
LEFT JOIN lead_records l ON l.lead_id = a.lead_id
LEFT JOIN client_accounts c ON c.client_id = a.client_id
WHERE l.lead_id IS NULL OR c.client_id IS NULL
