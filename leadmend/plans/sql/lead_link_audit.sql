-- Leads per link state.
SELECT state, count(*) AS leads FROM (
  SELECT CASE WHEN reference_id IS NULL THEN 'unlinked'
              WHEN reference_id = 0 THEN 'sentinel'
              WHEN EXISTS (SELECT 1 FROM crm_contacts c WHERE c.reference_id = l.reference_id) THEN 'known'
              ELSE 'stale' END AS state
  FROM lead_records l
) GROUP BY state
