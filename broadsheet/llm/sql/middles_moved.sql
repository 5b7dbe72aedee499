WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
        [('0x' || substr(sha256('1:' || doc_id), digit, 8))::BIGINT FOR digit IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        substr(whole, 1, low) AS head, substr(whole, low + 1, high - low) AS middle, substr(whole, high + 1) AS tail,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, IF(form = 'plain', NULL, low) AS prefix_chars, IF(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
