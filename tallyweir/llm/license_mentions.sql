-- Where each document names one of the four base families of licences, by comparing at every word.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
runs AS (
    SELECT doc_id, place,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text, '') AS run
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
mentions AS (
    SELECT doc_id, place, label
    FROM runs
    JOIN (VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'),
                 ('mit license', 'mit')) AS families(phrase, label) ON starts_with(run, phrase || ' ')
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id, n_words
