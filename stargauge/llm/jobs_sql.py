"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LOWER = "'abcdefghijklmnopqrstuvwxyz'"

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
records AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM payloads
)
SELECT page_id, payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, i, 5))::INT] FOR i IN range(1, 160, 5)], ''
       ) AS payload_digest,
       if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM records
"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), {_UPPER}, {_LOWER}) AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

COMMON_LINE_REPORT = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
),
lines AS (SELECT row_id, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM texts),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)), {_UPPER}, {_LOWER}) AS line_key
    FROM lines
),
judged AS (SELECT *, line_key <> '' AND count(DISTINCT row_id) OVER (PARTITION BY line_key) >= 10 AS goes FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged
GROUP BY row_id, doc_id
"""

RESAMPLED_DOCUMENTS = rf"""
WITH texts AS (SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark),
split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, is_target,
           regexp_extract_all(
               translate(coalesce(text, ''), {_UPPER}, {_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
),
uses AS MATERIALIZED (SELECT row_id, is_target, hex(encode(unnest(words))) AS word FROM split),
bits AS (
    SELECT word,
           [(('0x' || substr(word, i // 8 * 2 + 1, 2))::BIGINT >> (i % 8)) & 1 FOR i IN range(4 * length(word))] AS bits
    FROM (SELECT DISTINCT word FROM uses)
),
buckets AS (
    SELECT word, xor(list_reduce(
        [4294967295] || bits, lambda crc, next_bit: xor(crc >> 1, (xor(crc, next_bit) & 1) * 3988292384)
    ), 4294967295) % 10000 AS bucket
    FROM bits
),
features AS MATERIALIZED (SELECT row_id, is_target, bucket FROM uses JOIN buckets USING (word)),
counts AS (SELECT bucket, count(*) FILTER (is_target) AS t, count(*) - t AS s FROM features GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1)::DOUBLE * (sum(s) OVER () + 10000) / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000))
    ))::BIGINT AS gain
    FROM counts
),
weights AS (SELECT row_id, sum(gain)::BIGINT AS total FROM features JOIN gains USING (bucket) GROUP BY row_id),
scored AS (
    SELECT doc_id, len(words) AS n_features, coalesce(total, 0) AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || left(sha256(concat('2024:', doc_id)), 8))::BIGINT + 0.5::DOUBLE) / 4294967296
           )))::BIGINT AS score
    FROM split LEFT JOIN weights USING (row_id)
    WHERE NOT is_target
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id NULLS LAST) AS place,
           count(*) FILTER (n_features >= 20) OVER () // 10 AS n_drawn
    FROM scored
)
SELECT doc_id, n_features, weight, score, if(n_features >= 20 AND place <= n_drawn, place, NULL) AS rank FROM placed
"""

_ASSIGNMENT_CTE = """
assigned{n} AS MATERIALIZED (
    SELECT row_id, min((distance, cluster))[2] AS cluster, min(distance) AS distance
    FROM (
        SELECT row_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
        FROM components JOIN centroids{n} USING (dimension)
        GROUP BY ALL
    )
    GROUP BY row_id
)"""
_CENTROID_UPDATE_CTE = """
centroids{next} AS MATERIALIZED (
    SELECT cluster, dimension, coalesce(mean, c) AS c
    FROM centroids{n} LEFT JOIN (
        SELECT cluster, dimension, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN assigned{n} USING (row_id)
        GROUP BY ALL
    ) USING (cluster, dimension)
)"""

EMBEDDING_CLUSTERS = f"""
WITH kept AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256(concat('1:', vec_id))) AS row_id, vec_id, embedding
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
components AS MATERIALIZED (
    SELECT row_id, generate_subscripts(embedding, 1) AS dimension, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM kept
),
centroids0 AS (SELECT (row_id - 1)::INT AS cluster, dimension, x AS c FROM components WHERE row_id <= 16),
{",".join(f"{_ASSIGNMENT_CTE},{_CENTROID_UPDATE_CTE}".format(n=n, next=n + 1) for n in range(3))},{_ASSIGNMENT_CTE.format(n=3)},
digests AS (SELECT cluster, sha256(string_agg(c, ',' ORDER BY dimension)) AS centroid_sha256 FROM centroids3 GROUP BY 1)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM kept JOIN assigned3 USING (row_id) JOIN digests USING (cluster)
"""
