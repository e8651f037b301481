-- How far every lead has come, looked up table by table.
WITH splits AS (SELECT lead_id, min(split) AS split FROM @extract_and_clean_leads GROUP BY lead_id),
queued AS (
  SELECT lead_id, count(DISTINCT load_id) AS loads FROM lead_queue GROUP BY lead_id
),
pushed AS (
  SELECT lead_id, status FROM @apply_push_responses
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY load_id DESC) = 1
)
SELECT l.lead_id, l.reference_id,
       coalesce(l.email IN (SELECT lead_email FROM lead_email_list WHERE lead_email IS NOT NULL), false) AS requested,
       s.split, f.status AS lookup_status, coalesce(q.loads, 0) AS loads, p.status AS push_status, c.lead_nurture
FROM lead_records l
LEFT JOIN splits s ON s.lead_id = l.lead_id
LEFT JOIN @fill_reference_ids_from_lookup_log f ON f.lead_id = l.lead_id
LEFT JOIN queued q ON q.lead_id = l.lead_id
LEFT JOIN pushed p ON p.lead_id = l.lead_id
LEFT JOIN @latest_contact_snapshot c ON c.reference_id = l.reference_id
