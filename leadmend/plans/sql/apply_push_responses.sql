-- Queue rows with the latest logged update reply applied.
WITH update_classified AS (
  SELECT *,
         CASE WHEN http_status IS NULL OR http_status BETWEEN 400 AND 599 OR body IS NULL
                   OR NOT json_valid(body) THEN 'Request Error'
              WHEN json_extract_string(body, '$.fcResponse.responseStatus') = 'Error' THEN 'Error'
              WHEN json_type(body, '$.fcResponse.responseData.cmContact') = 'OBJECT'
                THEN json_extract_string(body, '$.fcResponse.responseData.cmContact.status')
              ELSE 'Error' END AS up_status
  FROM update_responses
),
latest_update AS (
  SELECT load_id, lead_id, up_status FROM (
    SELECT *, row_number() OVER (PARTITION BY load_id, lead_id ORDER BY logged_at DESC, request_id DESC) AS rn
    FROM update_classified
  ) WHERE rn = 1
)
SELECT q.lead_id, q.email, q.reference_id,
       CASE WHEN u.lead_id IS NOT NULL THEN u.up_status ELSE q.status END AS status, q.load_id
FROM lead_queue q
LEFT JOIN latest_update u ON u.load_id = q.load_id AND u.lead_id = q.lead_id
