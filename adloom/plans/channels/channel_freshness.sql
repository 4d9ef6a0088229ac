WITH lags AS (
    SELECT *, count(lag) OVER (PARTITION BY channel ORDER BY lag) AS within,
           count(lag) OVER (PARTITION BY channel) AS dated
    FROM (SELECT channel, report_date, loaded_at::DATE - report_date AS lag FROM channel_facts)
)
SELECT channel, min(report_date) AS first_date, max(report_date) AS last_date,
       ((SELECT max(report_date) FROM channel_facts) - max(report_date))::INTEGER AS days_behind,
       (last_date - first_date + 1 - count(DISTINCT report_date))::INTEGER AS missing_days,
       avg((lag > 1)::INTEGER) AS late_share,
       (min(lag) FILTER (within * 100 >= dated * 99))::INTEGER AS lag_p99
FROM lags
GROUP BY channel
