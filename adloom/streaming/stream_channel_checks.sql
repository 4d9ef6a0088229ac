SELECT channel, report_date, count(*) AS row_count, count(campaign) / count(*) AS campaign_present,
       count(*) FILTER (spend_cents >= 0) / count(*) AS spend_not_negative,
       count(*) FILTER (copies = 1) / count(*) AS id_unique,
       CASE WHEN least(campaign_present, spend_not_negative, id_unique) = 1 THEN 'Success'
            ELSE 'Failure' END AS constraint_status
FROM (SELECT *, count(*) OVER (PARTITION BY channel, report_date, row_id) AS copies FROM channel_facts)
GROUP BY channel, report_date
