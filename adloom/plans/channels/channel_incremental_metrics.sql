WITH loads AS (SELECT DISTINCT channel, loaded_at::DATE AS load_date FROM channel_facts),
so_far AS (
    SELECT l.load_date, f.*, count(*) OVER (PARTITION BY l.channel, l.load_date, row_id) AS copies
    FROM loads l JOIN channel_facts f ON f.channel = l.channel AND f.loaded_at::DATE <= l.load_date
)
SELECT channel, load_date, count(*) AS row_count, count(campaign) / count(*) AS campaign_completeness,
       count(*) FILTER (copies = 1) / count(*) AS id_uniqueness,
       min(spend_cents) AS spend_min, max(spend_cents) AS spend_max,
       avg(spend_cents) AS spend_mean, stddev_pop(spend_cents) AS spend_stddev
FROM so_far
GROUP BY channel, load_date
