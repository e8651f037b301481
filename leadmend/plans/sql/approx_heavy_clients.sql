-- Clients holding at least 1% of assessment rows (exact counts).
SELECT client_id, CAST(count(*) AS DOUBLE) AS rows,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM assessments) AS share
FROM assessments GROUP BY client_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM assessments)
