WITH feed AS (
    SELECT order_id, count(*) AS n, sum(commission_usd_amt) AS commission
    FROM bonus_feed WHERE order_id IS NOT NULL GROUP BY order_id
),
ledger AS (
    SELECT order_id, count(*) AS n FROM bonus_transmitted WHERE order_id IS NOT NULL GROUP BY order_id
),
agreeing AS (
    SELECT order_id FROM bonus_feed SEMI JOIN bonus_transmitted USING (order_id, posting_date)
)
SELECT order_id, coalesce(feed.n, 0) AS feed_rows, coalesce(ledger.n, 0) AS ledger_rows,
       coalesce(commission, 0)::DECIMAL(20, 1) AS commission,
       CASE WHEN ledger.n IS NULL THEN 'feed_only'
            WHEN feed.n IS NULL THEN 'ledger_only'
            WHEN order_id IN (SELECT order_id FROM agreeing) THEN 'matched'
            ELSE 'date_mismatch' END AS status
FROM feed FULL JOIN ledger USING (order_id)
