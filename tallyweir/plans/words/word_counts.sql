SELECT word, count(*) AS word_count FROM words GROUP BY word
