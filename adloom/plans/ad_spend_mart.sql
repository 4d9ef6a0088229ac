WITH airings AS (
    SELECT aired_at, translate(cost_usd, '$, ', '') AS dollars FROM spot_history WHERE spot_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY spot_id
        ORDER BY exported_at DESC, aired_at DESC NULLS LAST, network DESC NULLS LAST, market DESC NULLS LAST,
                 creative DESC NULLS LAST, length_s DESC NULLS LAST, audience DESC NULLS LAST,
                 cost_usd DESC NULLS LAST) = 1
), reports AS (
    SELECT * FROM channel_facts WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel, row_id
        ORDER BY loaded_at DESC, report_date DESC NULLS LAST, campaign DESC NULLS LAST,
                 placement DESC NULLS LAST, device DESC NULLS LAST, impressions DESC NULLS LAST,
                 clicks DESC NULLS LAST, spend_cents DESC NULLS LAST, currency DESC NULLS LAST) = 1
), items AS (
    SELECT 'tv' AS source, NULL AS channel, aired_at::DATE AS day,
           CASE WHEN regexp_full_match(dollars, '-?[0-9]{1,15}(\.[0-9]{1,2})?')
                THEN (dollars::DECIMAL(30, 2) * 100)::BIGINT END AS cents
    FROM airings
    UNION ALL
    SELECT 'digital', channel, report_date, CASE WHEN currency IN ('USD', 'usd') THEN spend_cents END
    FROM reports
    UNION ALL
    SELECT 'affiliate', NULL,
           CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND posting_date >= '0001'
                THEN try_cast(posting_date AS DATE) END,
           (commission_usd_amt * 100)::BIGINT
    FROM bonus_feed
)
SELECT source, channel, day, count(*) AS items, count(*) - count(cents) AS unpriced_items,
       coalesce(sum(cents), 0)::BIGINT AS spend_cents
FROM items
GROUP BY ALL
