-- Each document's stupid-backoff score under the trigram counts of all other documents.
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(range(len(words))) AS place, trim(lower(unnest(words)), '.,;:!?"''()') AS w
    FROM split
), trigrams AS (
    SELECT *, lag(w) OVER along AS v, lag(w, 2) OVER along AS u
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
           count(w) OVER (PARTITION BY w) - count(w) OVER (PARTITION BY doc_id, w) AS c1,
           count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY doc_id, v, w) AS c2,
           count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY doc_id, u, v, w) AS c3
    FROM trigrams
), scored AS (
    SELECT doc_id,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER along
                WHEN c2 > 0 THEN c2 / lag(c1) OVER along
                ELSE greatest(c1, 1) / greatest(c0, 1) END AS frequency,
           least(place + 1, 3) - sign(c1) - sign(c2) - sign(c3) AS backoffs
    FROM counted WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(frequency) AS n_words, CAST(coalesce(sum(backoffs), 0) AS BIGINT) AS n_backoffs,
       coalesce(sum(log10(frequency * pow(0.4, backoffs))), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
