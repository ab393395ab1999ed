-- Each product file's powers against all earlier ones of its business, at every power that occurs.
WITH files AS (
    SELECT business_id, source_file, min(received_at) AS landed_at, count(product_max_power) AS powers FROM products GROUP BY ALL
), counts AS (
    SELECT business_id, source_file, product_max_power AS v, count(*) AS n FROM products WHERE product_max_power IS NOT NULL GROUP BY ALL
), both_ AS (
    SELECT f.business_id, f.source_file, c.v, sum(c.n) FILTER (o.source_file = f.source_file) AS own, sum(c.n) FILTER (o.landed_at < f.landed_at) AS old
    FROM files f JOIN files o ON o.business_id = f.business_id AND (o.source_file = f.source_file OR o.landed_at < f.landed_at)
    JOIN counts c ON c.business_id = o.business_id AND c.source_file = o.source_file
    GROUP BY ALL
), shares AS (
    SELECT business_id, source_file, sum(old) OVER file AS earlier_powers,
           coalesce(sum(old) OVER up_to, 0) / sum(old) OVER file AS old_share,
           coalesce(sum(own) OVER up_to, 0) / sum(own) OVER file AS share
    FROM both_ WINDOW file AS (PARTITION BY business_id, source_file), up_to AS (PARTITION BY business_id, source_file ORDER BY v)
), shifts AS (
    SELECT business_id, source_file, max(earlier_powers) AS earlier_powers, max(abs(share - old_share)) AS shift FROM shares GROUP BY ALL
)
SELECT business_id, source_file, landed_at, powers, CAST(coalesce(earlier_powers, 0) AS BIGINT) AS earlier_powers, shift
FROM files LEFT JOIN shifts USING (business_id, source_file)
