WITH airings AS (
    SELECT DISTINCT spot_id, aired_at, market FROM spot_history
    WHERE spot_id IS NOT NULL AND aired_at IS NOT NULL AND market IS NOT NULL
),
actions AS (SELECT DISTINCT action_id, action_ts, market FROM action_history WHERE action_id IS NOT NULL)
SELECT spot_id, aired_at, s.market,
       count(*) FILTER (action_ts < aired_at) AS actions_before,
       count(*) FILTER (action_ts >= aired_at) AS actions_after,
       actions_after - actions_before AS difference
FROM airings s
LEFT JOIN actions a ON a.market = s.market
    AND action_ts >= aired_at - INTERVAL 10 MINUTE AND action_ts < aired_at + INTERVAL 10 MINUTE
GROUP BY spot_id, aired_at, s.market
