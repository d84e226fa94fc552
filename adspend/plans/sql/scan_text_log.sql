-- STANDALONE
WITH pieces AS (
    SELECT file_path, string_split_regex(value || chr(10), '\r\n|\r|\n') AS parts FROM adlog_lines
)
SELECT file_path, unnest(parts[1:len(parts) - 1]) AS value FROM pieces
