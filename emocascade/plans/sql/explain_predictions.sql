WITH cdocs AS (SELECT row_id AS doc_id, coalesce(text, '') AS text FROM annotations),
cwords AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+(?:''[\p{L}\p{N}_]+)?') AS w FROM cdocs),
cterms AS (SELECT doc_id, CASE WHEN len(w) >= 2 THEN w || [''] || list_transform(range(1, len(w) - 1), lambda k: w[k] || ' ' || w[k + 1]) ELSE w END AS t FROM cwords),
cocc AS (SELECT doc_id, len(t) AS n_terms, unnest(t) AS term FROM cterms),
df AS (SELECT term, count(DISTINCT doc_id) AS df FROM cocc GROUP BY term),
idf AS (SELECT term, df, ln((SELECT count(*) FROM annotations)::DOUBLE / (1 + df)) AS idf FROM df),
docs AS (SELECT DISTINCT prompt_id AS doc_id, coalesce(text, '') AS text FROM prompts),
words AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+(?:''[\p{L}\p{N}_]+)?') AS w FROM docs),
terms AS (SELECT doc_id, CASE WHEN len(w) >= 2 THEN w || [''] || list_transform(range(1, len(w) - 1), lambda k: w[k] || ' ' || w[k + 1]) ELSE w END AS t FROM words),
occ AS (SELECT doc_id, len(t) AS n_terms, unnest(t) AS term FROM terms),
tf AS (SELECT doc_id, term, count(*) AS cnt, any_value(n_terms) AS n_terms, count(*) / any_value(n_terms) AS tf FROM occ GROUP BY doc_id, term),
x AS (SELECT tf.doc_id, tf.term, tf.tf * idf.idf AS x FROM tf JOIN idf USING (term)),
lbl AS (SELECT * FROM (VALUES (0, 'admiration'), (1, 'amusement'), (2, 'anger'), (3, 'annoyance'), (4, 'approval'), (5, 'caring'), (6, 'confusion'), (7, 'curiosity'), (8, 'desire'), (9, 'disappointment'), (10, 'disapproval'), (11, 'disgust'), (12, 'embarrassment'), (13, 'excitement'), (14, 'fear'), (15, 'gratitude'), (16, 'grief'), (17, 'joy'), (18, 'love'), (19, 'nervousness'), (20, 'optimism'), (21, 'pride'), (22, 'realization'), (23, 'relief'), (24, 'remorse'), (25, 'sadness'), (26, 'surprise'), (27, 'neutral')) v(i, label)),
w2 AS (SELECT DISTINCT label, term, weight FROM model_weights WHERE version = 'v2'),
h2 AS (SELECT DISTINCT label, bias FROM model_heads WHERE version = 'v2'),
shares AS (SELECT x.doc_id, w2.label, x.term, x.x * w2.weight AS share FROM x JOIN w2 USING (term)),
z AS (SELECT d.doc_id, l.i, l.label, coalesce(h2.bias, 0) + coalesce(s.dot, 0) AS logit FROM docs d CROSS JOIN lbl l LEFT JOIN h2 USING (label) LEFT JOIN (SELECT doc_id, label, sum(share) AS dot FROM shares GROUP BY ALL) s ON s.doc_id = d.doc_id AND s.label = l.label),
best AS (SELECT * FROM z QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY logit DESC, i) = 1),
told AS (SELECT doc_id, label, list(term ORDER BY share DESC, term) AS terms, list(share ORDER BY share DESC, term) AS contributions FROM shares WHERE share <> 0 GROUP BY ALL)
SELECT doc_id AS prompt_id, label, logit, coalesce(terms, []) AS terms, coalesce(contributions, []) AS contributions FROM best LEFT JOIN told USING (doc_id, label);
