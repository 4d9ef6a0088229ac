WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ad_id, website_id, cid, commission_usd_amt, action_id,
                                              sid, posting_date, order_id, publisher_cid) > 1 AS surplus
    FROM bonus_feed WHERE order_id IS NOT NULL
)
SELECT order_id, count(*) AS feed_rows, count(DISTINCT publisher_cid) AS publishers,
       count(*) FILTER (surplus) AS surplus_rows,
       coalesce(sum(commission_usd_amt) FILTER (surplus), 0)::DECIMAL(20, 1) AS surplus_commission,
       EXISTS (SELECT 1 FROM bonus_transmitted t WHERE t.order_id = numbered.order_id) AS was_sent
FROM numbered
GROUP BY order_id
HAVING surplus_rows > 0 OR publishers > 1
