WITH RECURSIVE trimmed AS (
    SELECT channel, 0 AS rounds, count(*) AS kept, min(spend_cents) AS low_cents,
           max(spend_cents) AS high_cents, avg(spend_cents) AS mean, stddev_pop(spend_cents) AS stddev
    FROM channel_facts WHERE spend_cents IS NOT NULL GROUP BY channel
    UNION ALL
    SELECT channel, rounds + 1, count(*), min(spend_cents), max(spend_cents),
           avg(spend_cents), stddev_pop(spend_cents)
    FROM trimmed JOIN channel_facts USING (channel)
    WHERE spend_cents BETWEEN low_cents AND high_cents AND abs(spend_cents - mean) <= 4 * stddev
    GROUP BY channel, rounds, kept
    HAVING count(*) < kept
)
SELECT channel, rounds, kept, max(kept) OVER (PARTITION BY channel) - kept AS dropped,
       low_cents, high_cents, mean, stddev
FROM trimmed
QUALIFY rounds = max(rounds) OVER (PARTITION BY channel)
