-- Pairs of different normalised lead e-mails (exactly one '@') in one domain whose local parts
-- are exactly one insertion, deletion or substitution apart, counted in characters; each pair once.
WITH emails AS (
    SELECT DISTINCT lower(trim(email)) AS email
    FROM lead_records
    WHERE email IS NOT NULL
),
parts AS (
    SELECT email, split_part(email, '@', 1) AS local, split_part(email, '@', 2) AS domain
    FROM emails
    WHERE length(email) - length(replace(email, '@', '')) = 1
),
pairs AS (
    SELECT a.email AS email_a, b.email AS email_b, a.domain AS domain, a.local AS la, b.local AS lb
    FROM parts a
    JOIN parts b ON a.domain = b.domain AND a.email < b.email
    WHERE abs(length(a.local) - length(b.local)) <= 1
)
SELECT email_a, email_b, domain
FROM pairs
WHERE (length(la) = length(lb)
       AND len(list_filter(range(1, length(la) + 1),
                           lambda i: substring(la, i, 1) <> substring(lb, i, 1))) = 1)
   OR (length(la) = length(lb) + 1
       AND len(list_filter(range(1, length(la) + 1),
                           lambda i: substring(la, 1, i - 1) || substring(la, i + 1, length(la)) = lb)) > 0)
   OR (length(lb) = length(la) + 1
       AND len(list_filter(range(1, length(lb) + 1),
                           lambda i: substring(lb, 1, i - 1) || substring(lb, i + 1, length(lb)) = la)) > 0)
