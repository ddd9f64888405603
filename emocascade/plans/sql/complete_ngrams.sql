WITH docs AS (SELECT row_id AS doc_id, coalesce(text, '') AS text FROM annotations),
words AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+(?:''[\p{L}\p{N}_]+)?') AS w FROM docs)
SELECT doc_id, CASE WHEN len(w) >= 2 THEN w || list_transform(range(1, len(w)), lambda k: w[k] || ' ' || w[k + 1]) ELSE w END AS terms, (CASE WHEN len(w) >= 2 THEN 2 * len(w) - 1 ELSE len(w) END)::INT AS n_terms FROM words;
