-- Every pending row is sent once, in batches of 10,000, and succeeds where its contact exists.
WITH queue AS (SELECT * FROM @apply_push_responses),
pending AS (
  SELECT load_id, lead_id, (row_number() OVER (ORDER BY load_id, lead_id) - 1) // 10000 + 1 AS batch_no
  FROM queue WHERE status = 'pending'
)
SELECT q.lead_id, q.email, q.reference_id,
       CASE WHEN p.batch_no IS NULL THEN q.status
            WHEN q.reference_id IN (SELECT reference_id FROM crm_contacts) THEN 'Updated' ELSE 'Error' END AS status,
       q.load_id, p.batch_no
FROM queue q LEFT JOIN pending p ON p.load_id = q.load_id AND p.lead_id = q.lead_id
