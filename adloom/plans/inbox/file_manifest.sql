SELECT path, string_split(path, '/')[-1] AS file_name, string_split(file_name, '.')[1] AS stem,
       string_split(path, '/')[2] AS zone, size_bytes, modified_at
FROM object_listing
WHERE starts_with(path, 'staging/') AND starts_with(file_name, 'actions_') AND ends_with(path, 'zip')
