WITH docs AS (SELECT row_id AS doc_id, coalesce(text, '') AS text FROM annotations),
words AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+(?:''[\p{L}\p{N}_]+)?') AS w FROM docs),
terms AS (SELECT doc_id, CASE WHEN len(w) >= 2 THEN w || [''] || list_transform(range(1, len(w) - 1), lambda k: w[k] || ' ' || w[k + 1]) ELSE w END AS t FROM words),
occ AS (SELECT doc_id, len(t) AS n_terms, unnest(t) AS term FROM terms),
tf AS (SELECT doc_id, term, count(*) AS cnt, any_value(n_terms) AS n_terms, count(*) / any_value(n_terms) AS tf FROM occ GROUP BY doc_id, term),
df AS (SELECT term, count(DISTINCT doc_id) AS df FROM occ GROUP BY term),
idf AS (SELECT term, df, ln((SELECT count(*) FROM annotations)::DOUBLE / (1 + df)) AS idf FROM df),
x AS (SELECT tf.doc_id, tf.term, tf.tf * idf.idf AS x FROM tf JOIN idf USING (term)),
lbl AS (SELECT * FROM (VALUES (0, 'admiration'), (1, 'amusement'), (2, 'anger'), (3, 'annoyance'), (4, 'approval'), (5, 'caring'), (6, 'confusion'), (7, 'curiosity'), (8, 'desire'), (9, 'disappointment'), (10, 'disapproval'), (11, 'disgust'), (12, 'embarrassment'), (13, 'excitement'), (14, 'fear'), (15, 'gratitude'), (16, 'grief'), (17, 'joy'), (18, 'love'), (19, 'nervousness'), (20, 'optimism'), (21, 'pride'), (22, 'realization'), (23, 'relief'), (24, 'remorse'), (25, 'sadness'), (26, 'surprise'), (27, 'neutral')) v(i, label)),
w2 AS (SELECT DISTINCT label, term, weight FROM model_weights WHERE version = 'v2'),
h2 AS (SELECT DISTINCT label, bias FROM model_heads WHERE version = 'v2'),
z AS (SELECT d.doc_id, l.i, l.label, coalesce(s.dot, 0) + coalesce(h2.bias, 0) AS z FROM docs d CROSS JOIN lbl l LEFT JOIN (SELECT x.doc_id, w2.label, sum(x.x * w2.weight) AS dot FROM x JOIN w2 USING (term) GROUP BY ALL) s ON s.doc_id = d.doc_id AND s.label = l.label LEFT JOIN h2 ON h2.label = l.label),
p AS (SELECT doc_id, i, label, 1 / (1 + exp(-greatest(least(z, 709), -709))) AS p FROM z),
s AS (SELECT doc_id, i, label, least(greatest(4 * p - 2, 0), 1) AS score FROM p),
w1 AS (SELECT DISTINCT label, term, weight FROM model_weights WHERE version = 'v1'),
h1 AS (SELECT DISTINCT label, bias FROM model_heads WHERE version = 'v1'),
z1 AS (SELECT d.doc_id, l.label, coalesce(s.dot, 0) + coalesce(h1.bias, 0) AS z, h1.label IS NOT NULL AS has FROM docs d CROSS JOIN lbl l LEFT JOIN (SELECT x.doc_id, w1.label, sum(x.x * w1.weight) AS dot FROM x JOIN w1 USING (term) GROUP BY ALL) s ON s.doc_id = d.doc_id AND s.label = l.label LEFT JOIN h1 ON h1.label = l.label)
SELECT s.doc_id, s.label, round_even(s.score, 3) AS new, CASE WHEN z1.has THEN round_even(1 / (1 + exp(-greatest(least(z1.z, 709), -709))), 3) END AS old FROM s JOIN z1 USING (doc_id, label);
