WITH actions AS (
    SELECT * FROM action_history WHERE action_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY action_id
        ORDER BY exported_at DESC, action_ts DESC NULLS LAST, user_id DESC NULLS LAST,
                 action_type DESC NULLS LAST, market DESC NULLS LAST, spot_id DESC NULLS LAST,
                 revenue_cents DESC NULLS LAST) = 1
), touches AS (
    SELECT t.spot_id, p.revenue_cents,
           row_number() OVER (PARTITION BY p.action_id ORDER BY t.action_ts, t.action_id) AS place,
           count(*) OVER (PARTITION BY p.action_id) AS touches
    FROM actions p JOIN actions t
      ON t.user_id = p.user_id AND t.action_ts BETWEEN p.action_ts - INTERVAL 30 DAY AND p.action_ts
    WHERE p.action_type = 'purchase' AND p.revenue_cents > 0 AND t.spot_id IS NOT NULL
)
SELECT spot_id,
       coalesce(sum(revenue_cents) FILTER (place = 1), 0)::BIGINT AS first_touch_cents,
       coalesce(sum(revenue_cents) FILTER (place = touches), 0)::BIGINT AS last_touch_cents,
       sum(revenue_cents / touches) AS shared_cents
FROM touches
GROUP BY spot_id
