SELECT string_split(path, '/')[-1] AS file_name,
       count(*) FILTER (starts_with(path, 'inbox/')) AS in_inbox,
       count(*) FILTER (starts_with(path, 'staging/zipped/')) AS in_staging,
       count(*) FILTER (starts_with(path, 'staging/archive/')) AS in_archive,
       count(DISTINCT etag) AS versions, max(modified_at) AS last_modified_at,
       CASE WHEN in_archive = count(*) THEN 'done' WHEN in_archive > 0 THEN 'leftover'
            WHEN in_staging > 0 THEN 'landed' ELSE 'waiting' END AS state
FROM object_listing
WHERE regexp_matches(path, '^(inbox|staging/zipped|staging/archive)/')
  AND starts_with(string_split(path, '/')[-1], 'actions_')
GROUP BY 1
