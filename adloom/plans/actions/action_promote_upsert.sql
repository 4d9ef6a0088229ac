WITH latest AS (
    SELECT * FROM action_history WHERE action_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY action_id
        ORDER BY exported_at DESC, action_ts DESC NULLS LAST, user_id DESC NULLS LAST,
                 action_type DESC NULLS LAST, market DESC NULLS LAST, spot_id DESC NULLS LAST,
                 revenue_cents DESC NULLS LAST, page_url DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (exported_at), action_ts::DATE AS action_date FROM latest
UNION ALL
SELECT * FROM action_main ANTI JOIN latest USING (action_id)
