WITH exports AS (
    SELECT *,
       CASE WHEN regexp_full_match(translate(cost_usd, '$, ', ''), '-?[0-9]{1,15}(\.[0-9]{1,2})?')
            THEN (translate(cost_usd, '$, ', '')::DECIMAL(20, 2) * 100)::BIGINT END AS cents
    FROM spot_history WHERE spot_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY spot_id, exported_at
        ORDER BY aired_at DESC NULLS LAST, network DESC NULLS LAST, market DESC NULLS LAST,
                 creative DESC NULLS LAST, length_s DESC NULLS LAST, audience DESC NULLS LAST,
                 cost_usd DESC NULLS LAST) = 1
),
spots AS (
    SELECT spot_id, last(network ORDER BY exported_at) AS network,
           min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
           first(cents ORDER BY exported_at) AS first_cost_cents,
           last(cents ORDER BY exported_at) AS cost_cents
    FROM exports GROUP BY spot_id
)
SELECT *, coalesce(cost_cents, 0) - coalesce(first_cost_cents, 0) AS change_cents
FROM spots
WHERE cost_cents IS DISTINCT FROM first_cost_cents
