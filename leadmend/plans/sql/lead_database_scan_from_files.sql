-- All rows of the three exported tables under one set of columns.
SELECT 'lead' AS source, lead_id AS row_key, lead_id, CAST(NULL AS BIGINT) AS client_id, email, reference_id,
       CAST(NULL AS VARCHAR) AS name, CAST(NULL AS BIGINT) AS fc_contact_owner_id
FROM lead_records
UNION ALL
SELECT 'assessment', assessment_id, lead_id, client_id, NULL, NULL, NULL, NULL FROM assessments
UNION ALL
SELECT 'client', client_id, NULL, client_id, email, NULL, name, fc_contact_owner_id FROM client_accounts
