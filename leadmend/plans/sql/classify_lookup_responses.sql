-- Each logged lookup reply classified.
WITH lookup_ids AS (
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
)
SELECT request_id, lk_reference_id AS reference_id, lk_status AS status
FROM lookup_classified
