WITH feed AS (
    SELECT *,
           CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(posting_date AS DATE) END AS day,
           EXISTS (SELECT 1 FROM bonus_transmitted t WHERE t.order_id = f.order_id) AS was_sent
    FROM bonus_feed f
),
fields AS (
    SELECT list_transform(
               [ad_id, website_id, cid::VARCHAR, commission_usd_amt::VARCHAR, action_id, sid,
                strftime(day, '%m/%d/%Y'), order_id],
               lambda field: regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
           ) AS trimmed
    FROM feed
    WHERE publisher_cid IN (101, 103) AND NOT was_sent
      AND day >= DATE '2021-01-27' AND day < DATE '2021-03-01'
),
records AS (
    SELECT array_to_string(list_transform(trimmed, lambda field: CASE
               WHEN field IS NULL THEN ''
               WHEN field = '' OR regexp_matches(field, '[,"\r\n]')
                   THEN '"' || replace(replace(field, '\', '\\'), '"', '\"') || '"'
               ELSE field END), ',') AS record
    FROM fields
)
SELECT * FROM (VALUES (1, '&CID=1000'), (2, '&SUBID=20'), (3, '&DATEFMT=MM/DD/YYYY')) t(section, line)
UNION ALL
SELECT 4, unnest(string_split(record, chr(10))) FROM records
