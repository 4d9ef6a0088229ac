SELECT order_id,
       min(posting_date) FILTER (regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 AND try_cast(posting_date AS DATE) IS NOT NULL) AS posting_date
FROM bonus_transmitted
WHERE order_id IS NOT NULL
GROUP BY order_id
