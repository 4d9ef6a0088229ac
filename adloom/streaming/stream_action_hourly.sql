WITH actions AS (
    SELECT * FROM action_history WHERE action_id IS NOT NULL AND action_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY action_id, action_ts
                               ORDER BY exported_at, market DESC NULLS LAST) = 1
)
SELECT date_trunc('hour', action_ts) AS hour_start, market, count(*) AS actions,
       count(*) FILTER (exported_at > action_ts + INTERVAL 24 HOUR) AS late_actions
FROM actions
GROUP BY 1, 2
