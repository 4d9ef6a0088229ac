WITH latest AS (
    SELECT * FROM action_history WHERE action_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY action_id
        ORDER BY exported_at DESC, action_ts DESC NULLS LAST, user_id DESC NULLS LAST,
                 action_type DESC NULLS LAST, market DESC NULLS LAST, spot_id DESC NULLS LAST,
                 revenue_cents DESC NULLS LAST, page_url DESC NULLS LAST) = 1
),
compared AS (
    SELECT coalesce(s.action_id, m.action_id) AS action_id,
           count(s.action_id) > 0 AS staged, count(m.action_id) AS main_rows,
           concat_ws(',',
               CASE WHEN bool_or(s.action_ts IS DISTINCT FROM m.action_ts) THEN 'action_ts' END,
               CASE WHEN bool_or(s.user_id IS DISTINCT FROM m.user_id) THEN 'user_id' END,
               CASE WHEN bool_or(s.action_type IS DISTINCT FROM m.action_type) THEN 'action_type' END,
               CASE WHEN bool_or(s.market IS DISTINCT FROM m.market) THEN 'market' END,
               CASE WHEN bool_or(s.spot_id IS DISTINCT FROM m.spot_id) THEN 'spot_id' END,
               CASE WHEN bool_or(s.revenue_cents IS DISTINCT FROM m.revenue_cents) THEN 'revenue_cents' END,
               CASE WHEN bool_or(s.page_url IS DISTINCT FROM m.page_url) THEN 'page_url' END) AS differing
    FROM latest s
    FULL JOIN (SELECT * FROM action_main WHERE action_id IS NOT NULL) m ON s.action_id = m.action_id
    GROUP BY 1
)
SELECT action_id,
       CASE WHEN main_rows = 0 THEN 'added' WHEN NOT staged THEN 'removed' ELSE 'changed' END AS change,
       main_rows, CASE WHEN change = 'changed' THEN differing ELSE '' END AS changed_columns
FROM compared
WHERE main_rows = 0 OR NOT staged OR differing <> ''
