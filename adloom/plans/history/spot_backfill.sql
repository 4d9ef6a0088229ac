SELECT spot_id, aired_at, network, market, creative, length_s, audience,
       CASE WHEN regexp_full_match(translate(cost_usd, '$, ', ''), '-?[0-9]{1,15}(\.[0-9]{1,2})?')
            THEN (translate(cost_usd, '$, ', '')::DECIMAL(20, 2) * 100)::BIGINT END AS cost_cents,
       exported_at, aired_at::DATE AS spot_date
FROM spot_history
WHERE spot_id IS NOT NULL AND aired_at IS NOT NULL
