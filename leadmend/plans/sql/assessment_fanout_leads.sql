-- Leads with two or more assessment rows.
SELECT lead_id, count(*) AS assessment_rows, count(DISTINCT client_id) AS clients
FROM assessments GROUP BY lead_id HAVING count(*) >= 2
