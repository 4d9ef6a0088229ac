WITH marked AS (
    SELECT *, coalesce(campaign IS NOT NULL AND report_date < DATE '2021-03-01', false) AS is_training
    FROM channel_facts
),
of_placement AS (
    SELECT channel, placement, campaign FROM marked WHERE is_training GROUP BY channel, placement, campaign
    QUALIFY row_number() OVER (PARTITION BY channel, placement ORDER BY count(*) DESC, campaign) = 1
),
of_channel AS (
    SELECT channel, campaign FROM marked WHERE is_training GROUP BY channel, campaign
    QUALIFY row_number() OVER (PARTITION BY channel ORDER BY count(*) DESC, campaign) = 1
)
SELECT row_id, channel, report_date, placement, m.campaign,
       coalesce(p.campaign, c.campaign) AS predicted_campaign
FROM marked m JOIN of_channel c USING (channel) LEFT JOIN of_placement p USING (channel, placement)
WHERE NOT is_training
