WITH feed AS (
    SELECT *,
           CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(posting_date AS DATE) END AS day,
           EXISTS (SELECT 1 FROM bonus_transmitted t WHERE t.order_id = f.order_id) AS was_sent
    FROM bonus_feed f
)
SELECT order_id, publisher_cid, posting_date, commission_usd_amt, loaded_at,
       CASE WHEN coalesce(posting_date, '') = '' THEN 'missing'
            WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'no_such_date'
            ELSE 'bad_format' END AS reason,
       coalesce(publisher_cid IN (101, 103), false) AND NOT was_sent AS payable
FROM feed
WHERE day IS NULL
