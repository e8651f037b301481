-- Verdict per list row: missing, repeat or ok.
SELECT list_row, lead_email,
       CASE WHEN lead_email IS NULL OR trim(lead_email) = '' THEN 'missing'
            WHEN list_row > min(list_row) OVER (PARTITION BY lead_email) THEN 'repeat'
            ELSE 'ok' END AS verdict
FROM lead_email_list
