WITH feed AS (
    SELECT *,
           CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(posting_date AS DATE) END AS day,
           EXISTS (SELECT 1 FROM bonus_transmitted t WHERE t.order_id = f.order_id) AS was_sent
    FROM bonus_feed f
)
SELECT ['month', 'publisher', NULL, 'total'][grouping(publisher_cid, month) + 1] AS level,
       publisher_cid, month,
       count(*) FILTER (was_sent) AS sent_rows,
       count(*) FILTER (NOT was_sent) AS unsent_rows,
       coalesce(sum(commission_usd_amt) FILTER (was_sent), 0)::DECIMAL(20, 1) AS sent_commission,
       coalesce(sum(commission_usd_amt) FILTER (NOT was_sent), 0)::DECIMAL(20, 1) AS unsent_commission
FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM feed)
GROUP BY ROLLUP (publisher_cid, month)
