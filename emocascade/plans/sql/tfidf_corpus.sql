WITH docs AS (SELECT row_id AS doc_id, coalesce(text, '') AS text FROM annotations),
words AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+(?:''[\p{L}\p{N}_]+)?') AS w FROM docs),
terms AS (SELECT doc_id, CASE WHEN len(w) >= 2 THEN w || [''] || list_transform(range(1, len(w) - 1), lambda k: w[k] || ' ' || w[k + 1]) ELSE w END AS t FROM words),
occ AS (SELECT doc_id, len(t) AS n_terms, unnest(t) AS term FROM terms),
tf AS (SELECT doc_id, term, count(*) AS cnt, any_value(n_terms) AS n_terms, count(*) / any_value(n_terms) AS tf FROM occ GROUP BY doc_id, term),
df AS (SELECT term, count(DISTINCT doc_id) AS df FROM occ GROUP BY term),
idf AS (SELECT term, df, ln((SELECT count(*) FROM annotations)::DOUBLE / (1 + df)) AS idf FROM df),
x AS (SELECT tf.doc_id, tf.term, tf.tf * idf.idf AS x FROM tf JOIN idf USING (term))
SELECT doc_id, term, x FROM x;
