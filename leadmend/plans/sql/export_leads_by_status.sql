-- Tracked rows whose status is exactly Success after the lookup log is applied.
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
),
tracked AS (
  SELECT lead_id, CAST(0 AS BIGINT) AS reference_id, lead_email, client_id, client_name,
         client_email, fc_contact_owner_id, CAST(NULL AS VARCHAR) AS status
  FROM labelled WHERE split = 'clean'
),
lookup_ids AS (
  SELECT *,
         CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body, '$.fcResponse.responseData.cmContact.referenceId') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(body, '$.fcResponse.responseData.cmContact.referenceId') AS BIGINT)
                WHEN json_type(body, '$.fcResponse.responseData.cmContact.referenceId') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(body, '$.fcResponse.responseData.cmContact.referenceId'), '[0-9]+')
                  THEN TRY_CAST(json_extract_string(body, '$.fcResponse.responseData.cmContact.referenceId') AS BIGINT)
           END
         END AS lk_id
  FROM lookup_responses
), lookup_classified AS (
  SELECT *, CASE WHEN lk_status = 'Success' THEN lk_id END AS lk_reference_id
  FROM (
    SELECT *,
           CASE WHEN http_status IS NULL OR http_status BETWEEN 400 AND 599 OR body IS NULL
                     OR NOT json_valid(body) THEN 'Request Error'
                WHEN json_extract_string(body, '$.fcResponse.responseStatus') = 'Error' THEN 'Error'
                WHEN json_type(body, '$.fcResponse.responseData') = 'VARCHAR'
                     AND json_extract_string(body, '$.fcResponse.responseData') = 'No data found.' THEN 'No data found'
                WHEN json_type(body, '$.fcResponse.responseData.cmContact') = 'ARRAY' THEN 'Multiple results'
                WHEN json_type(body, '$.fcResponse.responseData.cmContact') = 'OBJECT' AND lk_id IS NOT NULL
                  THEN 'Success'
                ELSE 'Error' END AS lk_status
    FROM lookup_ids
  )
),
lookup_latest AS (
  SELECT lead_email, owner_id, request_id, lk_status, lk_reference_id, attempts FROM (
    SELECT *,
           row_number() OVER (PARTITION BY lead_email, owner_id ORDER BY logged_at DESC, request_id DESC) AS rn,
           count(DISTINCT request_id) OVER (PARTITION BY lead_email, owner_id) AS attempts
    FROM lookup_classified
  ) WHERE rn = 1
),
log_filled AS (
  SELECT t.lead_id,
         CASE WHEN t.reference_id = 0 AND coalesce(t.status, '') = '' AND r.lk_status = 'Success'
              THEN r.lk_reference_id ELSE t.reference_id END AS reference_id,
         t.lead_email, t.client_id, t.client_name, t.client_email, t.fc_contact_owner_id,
         CASE WHEN t.reference_id = 0 AND coalesce(t.status, '') = '' AND r.request_id IS NOT NULL
              THEN r.lk_status ELSE t.status END AS status
  FROM tracked t
  LEFT JOIN lookup_latest r ON r.lead_email = t.lead_email AND r.owner_id = t.fc_contact_owner_id
)
SELECT * FROM log_filled WHERE status = 'Success'
