WITH staged AS (
    SELECT path, etag, 'staging/archive/' || path AS archive_path,
           'inbox/' || string_split(path, '/')[3] AS inbox_path
    FROM object_listing
    WHERE starts_with(path, 'staging/zipped/actions_') AND ends_with(path, 'zip')
)
SELECT s.path, archive_path, inbox_path,
       CASE WHEN a.path IS NULL THEN 'absent' WHEN a.etag = s.etag THEN 'same' ELSE 'changed' END
           AS archive_state,
       CASE WHEN i.path IS NULL THEN 'absent' WHEN i.etag = s.etag THEN 'same' ELSE 'changed' END
           AS inbox_state,
       archive_state <> 'same' AS needs_copy, inbox_state = 'same' AS remove_from_inbox
FROM staged s
LEFT JOIN object_listing a ON a.path = archive_path
LEFT JOIN object_listing i ON i.path = inbox_path
