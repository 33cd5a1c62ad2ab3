WITH hourly AS (
    SELECT date_trunc('hour', append_time) AS hour_start, word, count(*) AS n
    FROM words WHERE word <> '' GROUP BY ALL
), compared AS (
    SELECT this.hour_start, this.word, this.n AS word_count, coalesce(earlier.n, 0) AS previous_count,
           word_count / (previous_count + 1) AS growth
    FROM hourly AS this
    LEFT JOIN hourly AS earlier
           ON earlier.word = this.word AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start, word,
       (row_number() OVER (PARTITION BY hour_start ORDER BY growth DESC, word))::INTEGER AS word_rank,
       word_count, previous_count, growth
FROM compared
WHERE word_count >= 3 AND growth > 1
QUALIFY word_rank <= 10
