WITH feed AS (
    SELECT *,
           CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(posting_date AS DATE) END AS day,
           EXISTS (SELECT 1 FROM bonus_transmitted t WHERE t.order_id = f.order_id) AS was_sent
    FROM bonus_feed f
)
SELECT ad_id, website_id, cid, commission_usd_amt, action_id, sid,
       strftime(day, '%m/%d/%Y') AS paid_order_ts, order_id
FROM feed
WHERE publisher_cid IN (101, 103) AND NOT was_sent
  AND day >= DATE '2021-01-28' AND day < DATE '2021-04-01'
