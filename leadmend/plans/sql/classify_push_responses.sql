-- Each logged update reply classified.
WITH update_classified AS (
  SELECT *,
         CASE WHEN http_status IS NULL OR http_status BETWEEN 400 AND 599 OR body IS NULL
                   OR NOT json_valid(body) THEN 'Request Error'
              WHEN json_extract_string(body, '$.fcResponse.responseStatus') = 'Error' THEN 'Error'
              WHEN json_type(body, '$.fcResponse.responseData.cmContact') = 'OBJECT'
                THEN json_extract_string(body, '$.fcResponse.responseData.cmContact.status')
              ELSE 'Error' END AS up_status
  FROM update_responses
)
SELECT request_id, up_status AS status FROM update_classified
