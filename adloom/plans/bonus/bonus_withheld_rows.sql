WITH feed AS (
    SELECT *,
           (SELECT max(try_cast(t.posting_date AS DATE)) FROM bonus_transmitted t
            WHERE t.order_id = f.order_id
              AND regexp_full_match(t.posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS last_sent_date
    FROM bonus_feed f
    WHERE publisher_cid IN (101, 103) AND regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT order_id, publisher_cid, posting_date, commission_usd_amt, last_sent_date,
       CASE WHEN last_sent_date IS NULL THEN 'undated_order'
            WHEN commission_usd_amt < 0 THEN 'reversal' ELSE 'addition' END AS kind
FROM feed
WHERE try_cast(posting_date AS DATE) >= DATE '2021-01-27'
  AND order_id IN (SELECT order_id FROM bonus_transmitted)
  AND coalesce(try_cast(posting_date AS DATE) > last_sent_date, true)
