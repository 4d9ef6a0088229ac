SELECT f.order_id, publisher_cid, f.posting_date, commission_usd_amt,
       t.order_id IS NOT NULL AS was_sent, t.posting_date AS ledger_posting_date
FROM bonus_feed f LEFT JOIN bonus_transmitted t ON f.order_id = t.order_id
