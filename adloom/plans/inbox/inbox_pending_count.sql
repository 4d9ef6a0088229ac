SELECT count(*) AS pending_files, count(*) FILTER (ends_with(path, 'zip')) AS pending_archives,
       coalesce(sum(size_bytes), 0)::BIGINT AS pending_bytes,
       min(modified_at) AS oldest_at, max(modified_at) AS newest_at, count(*) > 0 AS should_load
FROM object_listing
WHERE starts_with(path, 'inbox/actions_')
