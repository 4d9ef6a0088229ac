WITH feed AS (
    SELECT *, regexp_replace(order_id, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS trimmed
    FROM bonus_feed ANTI JOIN bonus_transmitted USING (order_id)
    WHERE publisher_cid IN (101, 103)
      AND regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(posting_date AS DATE) >= DATE '2021-01-27'
),
ledger AS (
    SELECT order_id AS sent_as, regexp_replace(order_id, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS trimmed
    FROM bonus_transmitted
    QUALIFY row_number() OVER (PARTITION BY lower(trimmed) ORDER BY order_id) = 1
)
SELECT order_id, publisher_cid, posting_date, commission_usd_amt, sent_as,
       CASE WHEN feed.trimmed = ledger.trimmed THEN 'blanks' ELSE 'case' END AS difference
FROM feed JOIN ledger ON lower(feed.trimmed) = lower(ledger.trimmed)
