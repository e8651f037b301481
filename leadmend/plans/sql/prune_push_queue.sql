-- Every pending queue row, after the logged update replies, with the reason to drop it or 'send'.
WITH queue AS (SELECT * FROM @apply_push_responses),
judged AS (
  SELECT q.load_id, q.lead_id, q.reference_id,
         CASE WHEN l.reference_id IS DISTINCT FROM q.reference_id THEN 'outdated'
              WHEN q.reference_id NOT IN (SELECT reference_id FROM crm_contacts) THEN 'no contact'
              WHEN q.reference_id IN (SELECT reference_id FROM crm_contacts WHERE lead_nurture = 'Yes')
                OR q.reference_id IN (SELECT reference_id FROM queue WHERE status = 'Updated') THEN 'done' END AS reason
  FROM queue q LEFT JOIN lead_records l USING (lead_id)
  WHERE q.status = 'pending'
)
SELECT load_id, lead_id, reference_id,
       coalesce(reason, CASE WHEN row_number() OVER (PARTITION BY reference_id, reason ORDER BY load_id, lead_id) = 1
                             THEN 'send' ELSE 'repeat' END) AS verdict
FROM judged
