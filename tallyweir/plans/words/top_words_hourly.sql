SELECT topic, hour_start, word,
       (row_number() OVER (PARTITION BY topic, hour_start ORDER BY n DESC, word))::INTEGER AS word_rank,
       n AS word_count
FROM (
    SELECT topic, date_trunc('hour', append_time) AS hour_start, word, count(*) AS n
    FROM words WHERE word <> '' GROUP BY ALL
)
QUALIFY word_rank <= 10
