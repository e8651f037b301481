-- Leads queued in several loads.
SELECT g.lead_id, g.loads, g.latest_load, q.status AS latest_status
FROM (SELECT lead_id, count(DISTINCT load_id) AS loads, max(load_id) AS latest_load
      FROM lead_queue GROUP BY lead_id HAVING count(DISTINCT load_id) >= 2) g
JOIN lead_queue q ON q.lead_id = g.lead_id AND q.load_id = g.latest_load
