-- For every document, the longest of those that are equal to it without white space.
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY body ORDER BY characters DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = keep_id AS kept,
       sha256(body) AS text_sha256
FROM normalised
