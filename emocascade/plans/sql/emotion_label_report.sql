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
tgt AS (SELECT doc_id, label, y FROM (SELECT row_id AS doc_id, admiration::INT AS admiration, amusement::INT AS amusement, anger::INT AS anger, annoyance::INT AS annoyance, approval::INT AS approval, caring::INT AS caring, confusion::INT AS confusion, curiosity::INT AS curiosity, desire::INT AS desire, disappointment::INT AS disappointment, disapproval::INT AS disapproval, disgust::INT AS disgust, embarrassment::INT AS embarrassment, example_very_unclear::INT AS example_very_unclear, excitement::INT AS excitement, fear::INT AS fear, gratitude::INT AS gratitude, joy::INT AS joy, grief::INT AS grief, love::INT AS love, nervousness::INT AS nervousness, optimism::INT AS optimism, pride::INT AS pride, realization::INT AS realization, relief::INT AS relief, remorse::INT AS remorse, sadness::INT AS sadness, surprise::INT AS surprise, neutral::INT AS neutral FROM annotations) UNPIVOT (y FOR label IN (admiration, amusement, anger, annoyance, approval, caring, confusion, curiosity, desire, disappointment, disapproval, disgust, embarrassment, example_very_unclear, excitement, fear, gratitude, joy, grief, love, nervousness, optimism, pride, realization, relief, remorse, sadness, surprise, neutral)))
SELECT p.label, count(*) FILTER (WHERE round_even(4 * p.p - 2, 0) >= 1 AND t.y = 1) AS tp, count(*) FILTER (WHERE round_even(4 * p.p - 2, 0) >= 1 AND t.y = 0) AS fp, count(*) FILTER (WHERE round_even(4 * p.p - 2, 0) < 1 AND t.y = 1) AS fn, count(*) FILTER (WHERE round_even(4 * p.p - 2, 0) < 1 AND t.y = 0) AS tn FROM p JOIN tgt t ON t.doc_id = p.doc_id AND t.label = p.label GROUP BY p.label;
