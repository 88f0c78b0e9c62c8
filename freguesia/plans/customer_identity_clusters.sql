-- Customer ids grouped by transitively shared normalised emails; smallest id names the group.
WITH RECURSIVE stg_customers AS (
    SELECT customer_id, nome AS customer_name, email, cidade AS city, estado AS state,
           CAST(signup_date AS TIMESTAMP) AS signup_date, is_active
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND email IS NOT NULL
),
links AS (
    SELECT DISTINCT customer_id, CASE WHEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) <> '' THEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) END AS email_key FROM stg_customers
),
edges AS (
    SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst
    FROM links a JOIN links b ON a.email_key = b.email_key
    WHERE a.email_key IS NOT NULL
),
reach(node, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM stg_customers
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
),
clusters AS (SELECT node AS customer_id, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
