-- Batch number of every pending queue row.
SELECT load_id, lead_id,
       CAST(ceil(row_number() OVER (ORDER BY load_id, lead_id) / 10000.0) AS BIGINT) AS batch_no
FROM lead_queue WHERE status = 'pending'
