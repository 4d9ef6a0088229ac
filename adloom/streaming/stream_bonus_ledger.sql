WITH feed AS (
    SELECT *,
           CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(posting_date AS DATE) END AS day,
           EXISTS (SELECT 1 FROM bonus_transmitted t WHERE t.order_id = f.order_id) AS was_sent
    FROM bonus_feed f
)
SELECT order_id, count(*) AS feed_rows,
       coalesce(sum(commission_usd_amt), 0)::DECIMAL(20, 1) AS commission, min(day) AS first_posted
FROM feed
WHERE publisher_cid IN (101, 103) AND NOT was_sent AND day >= DATE '2021-01-27' AND order_id IS NOT NULL
GROUP BY order_id
