WITH span AS (SELECT min(report_date) AS first_day, max(report_date) AS last_day FROM channel_facts),
calendar AS (
    SELECT channel, first_day,
           unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT DISTINCT channel FROM channel_facts WHERE report_date IS NOT NULL), span
),
series AS (
    SELECT channel, first_day, report_date, unnest(['rows', 'spend_cents']) AS measure,
           unnest([count(loaded_at), coalesce(sum(spend_cents), 0)::BIGINT]) AS value
    FROM calendar LEFT JOIN channel_facts USING (channel, report_date)
    GROUP BY channel, first_day, report_date
),
compared AS (
    SELECT *, median(value) OVER (PARTITION BY channel, measure, dayofweek(report_date)
                                  ORDER BY report_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline
    FROM series
)
SELECT channel, measure, report_date, value, baseline,
       CASE WHEN value > baseline + abs(baseline) / 2 THEN 'high'
            WHEN value < baseline - abs(baseline) / 2 THEN 'low' ELSE 'normal' END AS verdict
FROM compared
WHERE report_date >= first_day + 28
