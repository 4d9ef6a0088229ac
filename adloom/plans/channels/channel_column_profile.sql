WITH cells(channel, column_name, text, number) AS (
    SELECT channel, 'row_id', row_id::VARCHAR, row_id FROM channel_facts
    UNION ALL SELECT channel, 'report_date', report_date::VARCHAR, report_date - DATE '1970-01-01' FROM channel_facts
    UNION ALL SELECT channel, 'campaign', campaign::VARCHAR, NULL FROM channel_facts
    UNION ALL SELECT channel, 'placement', placement::VARCHAR, NULL FROM channel_facts
    UNION ALL SELECT channel, 'device', device::VARCHAR, NULL FROM channel_facts
    UNION ALL SELECT channel, 'impressions', impressions::VARCHAR, impressions FROM channel_facts
    UNION ALL SELECT channel, 'clicks', clicks::VARCHAR, clicks FROM channel_facts
    UNION ALL SELECT channel, 'spend_cents', spend_cents::VARCHAR, spend_cents FROM channel_facts
    UNION ALL SELECT channel, 'currency', currency::VARCHAR, NULL FROM channel_facts
),
counted AS (
    SELECT *, count(text) OVER (PARTITION BY channel, column_name, text) AS copies,
           CASE WHEN column_name IN ('impressions', 'clicks', 'spend_cents') THEN number END AS measure
    FROM cells
)
SELECT channel, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       first(text ORDER BY number NULLS LAST, text NULLS LAST) AS min_value,
       first(text ORDER BY number DESC NULLS LAST, text DESC NULLS LAST) AS max_value,
       first(text ORDER BY copies DESC, number, text) AS top_value, max(copies) AS top_count,
       avg(measure) AS mean, stddev_pop(measure) AS stddev
FROM counted
GROUP BY channel, column_name
