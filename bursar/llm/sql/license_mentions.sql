WITH names (label, phrase) AS (
    VALUES ('gpl', 'gnu general public license'), ('apache', 'apache license'),
           ('cc-by', 'cc by'), ('mit', 'mit license')
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), windows AS (
    SELECT row_id, place,
           concat_ws(' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead, lead(word, 3) OVER ahead, '') AS four
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts)
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place)
), found AS (
    SELECT row_id, count(*) AS places, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS listed
    FROM windows JOIN names ON starts_with(four, phrase || ' ')
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
       coalesce(listed, '') AS base_labels
FROM texts LEFT JOIN found USING (row_id)
