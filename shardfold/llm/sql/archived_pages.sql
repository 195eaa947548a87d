-- Every page's payload size and base32 SHA-1, and the earlier page with the same payload, if there is one.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS first_id,
           unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[substr(bits, 5 * place + 1, 5)::BIT::INTEGER + 1] FOR place IN range(32)
       ], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to,
       NULL::VARCHAR AS problem
FROM payloads
