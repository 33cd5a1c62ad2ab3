-- Definitions shared by the queries' SQL: distinct records as text, their log lines and their words.
WITH utf8 AS (
    -- In hexadecimal: ASCII, or the longest start of a two-, three- or four-byte character, or any one byte.
    SELECT '(?:[0-7].)+|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?'
        || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..' AS piece
),
decoded AS NOT MATERIALIZED (
    SELECT stored.*,
           coalesce(try(decode(record_key)), array_to_string(list_transform(
               regexp_extract_all(hex(record_key), piece),
               lambda p: CASE WHEN encode(decode(unhex(p), 'replace')) = unhex(p)
                              THEN decode(unhex(p), 'replace') ELSE chr(65533) END), '')) AS host,
           coalesce(try(decode(payload)), array_to_string(list_transform(
               regexp_extract_all(hex(payload), piece),
               lambda p: CASE WHEN encode(decode(unhex(p), 'replace')) = unhex(p)
                              THEN decode(unhex(p), 'replace') ELSE chr(65533) END), '')) AS payload_text,
           coalesce(octet_length(payload), 0) AS size
    FROM (SELECT DISTINCT 'log' AS kind, * FROM log_records
          UNION ALL BY NAME
          SELECT DISTINCT 'text' AS kind, * FROM text_records) AS stored, utf8
),
logs AS (SELECT * FROM decoded WHERE kind = 'log'),
texts AS (SELECT * FROM decoded WHERE kind = 'text'),
stamped AS (
    -- The records that begin with an accepted time, and the rest of their text.
    SELECT * EXCLUDE (f),
           CASE WHEN f[1] > 0 AND f[2] BETWEEN 1 AND 12
                THEN least(make_date(f[1], f[2], 1) + (f[3] - 1), last_day(make_date(f[1], f[2], 1)))
                     + to_seconds(f[4] * 3600 + f[5] * 60 + f[6]) END AS log_time,
           substr(payload_text, 20) AS rest
    FROM (SELECT *, TRY_CAST(regexp_extract_all(substr(payload_text, 1, 19), '\d+') AS INTEGER[]) AS f
          FROM logs WHERE regexp_matches(payload_text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'))
    WHERE f[1] > 0 AND f[2] BETWEEN 1 AND 12 AND f[3] BETWEEN 1 AND 31
      AND (f[4] < 24 AND f[5] < 60 AND f[6] < 60 OR f[4:6] = [24, 0, 0])
),
headed AS (
    SELECT *, regexp_extract(rest, '[A-Z]+') AS log_level,
           substr(rest, 2 + length(log_level)) AS message,
           date_trunc('minute', log_time) AS log_minute,
           NOT regexp_matches(message, '[\n\r\x{85}\x{2028}\x{2029}]') AS is_valid
    FROM stamped WHERE regexp_matches(rest, '^[ \x09-\x0D][A-Z]')
),
lines AS (SELECT *, regexp_extract_all(message, '[^ \t]+') AS pieces FROM headed WHERE is_valid),
errors AS (SELECT * FROM lines WHERE log_level = 'ERROR'),
words AS (
    SELECT topic, partition_id, record_offset, append_time,
           unnest(string_split(rtrim(payload_text, ' '), ' ')) AS word
    FROM texts WHERE payload_text = '' OR rtrim(payload_text, ' ') <> ''
),
commits AS (SELECT DISTINCT * FROM group_commits WHERE committed_offset IS NOT NULL),
entries AS (SELECT DISTINCT * FROM batch_ranges)
