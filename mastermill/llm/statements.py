"""Reference DuckDB SQL for validating corpus query results on small datasets."""

# Base32-encode the digest: every five hex digits map to four base32 digits.
PAYLOAD_ACCOUNTS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), owned AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digest,
        max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string([
        substr(
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            1 + ((('0x' || substr(digest, n // 4 * 5 + 1, 5))::BIGINT >> (15 - n % 4 * 5)) & 31),
            1
        ) FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM owned
"""

WORDS_OUTSIDE_REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), passages AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
        ) AS passage
    FROM placed
    QUALIFY place + 35 <= n_words
), repeated AS (
    SELECT doc_id, place, true AS starts_repeat
    FROM passages
    QUALIFY count(*) OVER (PARTITION BY passage) > 1
), judged AS (
    SELECT doc_id, place, word,
        count(starts_repeat) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
        ) > 0 AS removed
    FROM placed LEFT JOIN repeated USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
