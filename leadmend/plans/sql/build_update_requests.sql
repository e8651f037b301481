-- Update request XML for each row of the next batch.
WITH batch AS (
  SELECT * FROM lead_queue WHERE status = 'pending' ORDER BY load_id, lead_id LIMIT 10000
)
SELECT load_id, lead_id, reference_id,
       '<fcRequest><cmContact><referenceId>' || CAST(reference_id AS VARCHAR)
       || '</referenceId><leadNurtureFlag>Yes</leadNurtureFlag></cmContact></fcRequest>' AS xml_string
FROM batch
