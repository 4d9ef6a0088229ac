WITH feed AS (
    SELECT *,
           CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(posting_date AS DATE) END AS day,
           EXISTS (SELECT 1 FROM bonus_transmitted t WHERE t.order_id = f.order_id) AS was_sent
    FROM bonus_feed f
),
runs AS (
    SELECT unnest(generate_series(DATE '2021-01-28', DATE '2021-04-01', INTERVAL 1 DAY))::DATE AS run_date
),
offered AS (
    SELECT *, min(run_date) OVER (PARTITION BY order_id) AS first_run
    FROM feed JOIN runs ON day >= run_date - 5 AND day < run_date AND loaded_at < run_date
    WHERE publisher_cid IN (101, 103) AND NOT was_sent AND day >= DATE '2021-01-27'
)
SELECT run_date, ad_id, website_id, cid, commission_usd_amt, action_id, sid,
       strftime(day, '%m/%d/%Y') AS paid_order_ts, order_id
FROM offered
WHERE order_id IS NULL OR run_date = first_run
