WITH latest AS (
    SELECT * FROM action_history WHERE action_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY action_id
        ORDER BY exported_at DESC, action_ts DESC NULLS LAST, user_id DESC NULLS LAST,
                 action_type DESC NULLS LAST, market DESC NULLS LAST, spot_id DESC NULLS LAST,
                 revenue_cents DESC NULLS LAST, page_url DESC NULLS LAST) = 1
), lake AS (
    SELECT action_ts::DATE AS action_date, action_id, revenue_cents FROM latest
    UNION ALL
    SELECT action_date, action_id, revenue_cents FROM action_main ANTI JOIN latest USING (action_id)
)
SELECT action_date, count(*) AS row_count, count(DISTINCT action_id) AS action_ids,
       coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents
FROM lake
GROUP BY action_date
