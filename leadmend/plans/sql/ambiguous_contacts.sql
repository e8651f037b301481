-- (email, owner) pairs held by several contacts.
SELECT email, owner_id, count(DISTINCT reference_id) AS contacts
FROM crm_contacts WHERE owner_id IS NOT NULL
GROUP BY email, owner_id HAVING count(DISTINCT reference_id) >= 2
