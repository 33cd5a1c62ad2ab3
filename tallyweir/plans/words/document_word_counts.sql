SELECT source, word, count(*) AS word_count
FROM (
    SELECT source, unnest(string_split(rtrim(text, ' '), ' ')) AS word
    FROM documents
    WHERE text = '' OR rtrim(text, ' ') <> ''
)
GROUP BY ALL
