WITH latest AS (
    SELECT * FROM action_history WHERE action_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY action_id
        ORDER BY exported_at DESC, action_ts DESC NULLS LAST, user_id DESC NULLS LAST,
                 action_type DESC NULLS LAST, market DESC NULLS LAST, spot_id DESC NULLS LAST,
                 revenue_cents DESC NULLS LAST, page_url DESC NULLS LAST) = 1
),
spots AS (
    SELECT *,
       CASE WHEN regexp_full_match(translate(cost_usd, '$, ', ''), '-?[0-9]{1,15}(\.[0-9]{1,2})?')
            THEN (translate(cost_usd, '$, ', '')::DECIMAL(20, 2) * 100)::BIGINT END AS cents
    FROM spot_history WHERE spot_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY spot_id
        ORDER BY exported_at DESC, aired_at DESC NULLS LAST, network DESC NULLS LAST,
                 market DESC NULLS LAST, creative DESC NULLS LAST, length_s DESC NULLS LAST,
                 audience DESC NULLS LAST, cost_usd DESC NULLS LAST) = 1
),
credited AS (SELECT spot_id, count(*) AS n, sum(revenue_cents) AS revenue FROM latest GROUP BY spot_id)
SELECT network, date_trunc('week', aired_at)::DATE AS week, count(*) AS spots,
       coalesce(sum(cents), 0)::BIGINT AS cost_cents, coalesce(sum(n), 0)::BIGINT AS actions,
       coalesce(sum(revenue), 0)::BIGINT AS revenue_cents,
       cost_cents / nullif(actions, 0) AS cents_per_action
FROM spots LEFT JOIN credited USING (spot_id)
GROUP BY 1, 2
