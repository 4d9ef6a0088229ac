WITH kept AS (
    SELECT *, (action_ts, user_id, action_type, market, spot_id, revenue_cents, page_url) AS state
    FROM action_history WHERE action_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY action_id, exported_at
        ORDER BY action_ts DESC NULLS LAST, user_id DESC NULLS LAST,
                 action_type DESC NULLS LAST, market DESC NULLS LAST, spot_id DESC NULLS LAST,
                 revenue_cents DESC NULLS LAST, page_url DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM kept
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY action_id ORDER BY exported_at)
)
SELECT action_id, action_ts, user_id, action_type, market, spot_id, revenue_cents, page_url,
       (row_number() OVER in_order)::INTEGER AS version,
       exported_at AS valid_from, lead(exported_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY action_id ORDER BY exported_at)
