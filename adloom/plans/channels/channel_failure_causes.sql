WITH channels AS (
    SELECT channel, count(*) AS all_rows, count(*) - count(campaign) AS all_bad
    FROM channel_facts GROUP BY channel
),
slices AS (
    SELECT channel, report_date, device, placement,
           count(*) AS row_count, count(*) - count(campaign) AS bad_rows
    FROM channel_facts
    GROUP BY channel, CUBE (report_date, device, placement)
    HAVING grouping(report_date, device, placement) < 7
       AND (grouping(report_date) = 1 OR report_date IS NOT NULL)
       AND (grouping(device) = 1 OR device IS NOT NULL)
       AND (grouping(placement) = 1 OR placement IS NOT NULL)
)
SELECT slices.*, bad_rows / all_bad AS coverage, (bad_rows * all_rows) / (row_count * all_bad) AS ratio
FROM slices JOIN channels USING (channel)
WHERE bad_rows >= 2 AND bad_rows * 50 >= all_bad AND bad_rows * all_rows >= 2 * row_count * all_bad
