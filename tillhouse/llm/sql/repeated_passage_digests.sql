-- What remains of each text without the strings of 200 bytes that start in several places, from every such string.
WITH
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
),
windows AS (
    SELECT row_no, start, md5_number(bytes[start + 1 : start + 200]) AS digest
    FROM (SELECT row_no, bytes, unnest(range(n_bytes - 199)) AS start FROM texts)
),
-- Each repeated string, and the end of each text, closes a stretch that began after the repeated string before it.
stops AS (
    SELECT row_no, start AS stop FROM windows QUALIFY count(*) OVER (PARTITION BY digest) > 1
    UNION ALL SELECT row_no, n_bytes FROM texts
),
stretches AS (
    SELECT row_no, stop, coalesce(lag(stop + 200) OVER (PARTITION BY row_no ORDER BY stop), 0) AS start
    FROM stops QUALIFY start < stop OR start = 0
)
SELECT
    doc_id,
    n_bytes,
    (n_bytes - sum(stop - start))::BIGINT AS n_removed,
    count(*) FILTER (stop < n_bytes) AS n_spans,
    sha256(unhex(string_agg(hex(bytes[start + 1 : stop]), '' ORDER BY start))) AS kept_sha256
FROM texts JOIN stretches USING (row_no)
GROUP BY row_no, doc_id, n_bytes
