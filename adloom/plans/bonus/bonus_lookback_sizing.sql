WITH feed AS (
    SELECT *,
           CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(posting_date AS DATE) END AS day
    FROM bonus_feed
),
tried AS (
    SELECT publisher_cid, commission_usd_amt, loaded_at::DATE - day AS lateness,
           unnest(range(31))::INTEGER AS lookback_days
    FROM feed WHERE day IS NOT NULL
)
SELECT publisher_cid, lookback_days,
       count(*) FILTER (lateness <= lookback_days) AS caught_rows,
       count(*) FILTER (lateness > lookback_days) AS missed_rows,
       caught_rows / count(*) AS caught_share,
       coalesce(sum(commission_usd_amt) FILTER (lateness > lookback_days), 0)::DECIMAL(20, 1)
           AS missed_commission
FROM tried
GROUP BY publisher_cid, lookback_days
