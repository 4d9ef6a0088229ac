SELECT channel, row_id, count(*) AS row_count,
       count(DISTINCT (report_date, campaign, placement, device, impressions, clicks, spend_cents,
                       currency)) AS variants,
       CASE WHEN variants = 1 THEN 'copy' ELSE 'conflict' END AS kind,
       coalesce(sum(spend_cents) FILTER (standing > 1), 0)::BIGINT AS surplus_spend_cents,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY channel, row_id
                                   ORDER BY loaded_at DESC, spend_cents DESC NULLS LAST) AS standing
      FROM channel_facts WHERE row_id IS NOT NULL)
GROUP BY channel, row_id
HAVING count(*) > 1
