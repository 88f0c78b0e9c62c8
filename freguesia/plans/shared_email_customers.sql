-- Normalised emails held by two or more customer ids.
SELECT email_key, count(DISTINCT customer_id) AS customers
FROM (SELECT customer_id, CASE WHEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) <> '' THEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) END AS email_key FROM raw_customers WHERE customer_id IS NOT NULL)
WHERE email_key IS NOT NULL
GROUP BY email_key HAVING count(DISTINCT customer_id) > 1
