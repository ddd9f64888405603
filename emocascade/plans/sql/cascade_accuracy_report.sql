WITH docs AS (SELECT row_id AS doc_id, coalesce(text, '') AS text FROM annotations),
words AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+(?:''[\p{L}\p{N}_]+)?') AS w FROM docs),
terms AS (SELECT doc_id, CASE WHEN len(w) >= 2 THEN w || [''] || list_transform(range(1, len(w) - 1), lambda k: w[k] || ' ' || w[k + 1]) ELSE w END AS t FROM words),
occ AS (SELECT doc_id, len(t) AS n_terms, unnest(t) AS term FROM terms),
tf AS (SELECT doc_id, term, count(*) AS cnt, any_value(n_terms) AS n_terms, count(*) / any_value(n_terms) AS tf FROM occ GROUP BY doc_id, term),
df AS (SELECT term, count(DISTINCT doc_id) AS df FROM occ GROUP BY term),
idf AS (SELECT term, df, ln((SELECT count(*) FROM annotations)::DOUBLE / (1 + df)) AS idf FROM df),
x AS (SELECT tf.doc_id, tf.term, tf.tf * idf.idf AS x FROM tf JOIN idf USING (term)),
adocs AS (SELECT row_id AS doc_id, coalesce(text, '') AS text FROM annotations WHERE row_id IN (SELECT row_id FROM emoji_answers)),
lbl AS (SELECT * FROM (VALUES (0, 'admiration'), (1, 'amusement'), (2, 'anger'), (3, 'annoyance'), (4, 'approval'), (5, 'caring'), (6, 'confusion'), (7, 'curiosity'), (8, 'desire'), (9, 'disappointment'), (10, 'disapproval'), (11, 'disgust'), (12, 'embarrassment'), (13, 'excitement'), (14, 'fear'), (15, 'gratitude'), (16, 'grief'), (17, 'joy'), (18, 'love'), (19, 'nervousness'), (20, 'optimism'), (21, 'pride'), (22, 'realization'), (23, 'relief'), (24, 'remorse'), (25, 'sadness'), (26, 'surprise'), (27, 'neutral')) v(i, label)),
w2 AS (SELECT DISTINCT label, term, weight FROM model_weights WHERE version = 'v2'),
h2 AS (SELECT DISTINCT label, bias FROM model_heads WHERE version = 'v2'),
z AS (SELECT d.doc_id, l.i, l.label, coalesce(s.dot, 0) + coalesce(h2.bias, 0) AS z FROM adocs d CROSS JOIN lbl l LEFT JOIN (SELECT x.doc_id, w2.label, sum(x.x * w2.weight) AS dot FROM x JOIN w2 USING (term) GROUP BY ALL) s ON s.doc_id = d.doc_id AND s.label = l.label LEFT JOIN h2 ON h2.label = l.label),
p AS (SELECT doc_id, i, label, 1 / (1 + exp(-greatest(least(z, 709), -709))) AS p FROM z),
s AS (SELECT doc_id, i, label, least(greatest(4 * p - 2, 0), 1) AS score FROM p),
hw AS (SELECT * FROM head_weights),
emo AS (SELECT * FROM (VALUES (0, 'smile'), (1, 'cry'), (2, 'angry'), (3, 'scared'), (4, 'surprised'), (5, 'sick'), (6, 'heart'), (7, 'starstruck'), (8, 'thinking'), (9, 'neutral_face')) v(j, emoji)),
hd AS (SELECT v.doc_id, sum(v.score * hw.smile) AS smile , sum(v.score * hw.cry) AS cry , sum(v.score * hw.angry) AS angry , sum(v.score * hw.scared) AS scared , sum(v.score * hw.surprised) AS surprised , sum(v.score * hw.sick) AS sick , sum(v.score * hw.heart) AS heart , sum(v.score * hw.starstruck) AS starstruck , sum(v.score * hw.thinking) AS thinking , sum(v.score * hw.neutral_face) AS neutral_face FROM s v JOIN hw ON hw.emotion = v.label GROUP BY v.doc_id),
hb AS (SELECT (SELECT smile FROM hw WHERE emotion = 'bias') AS b_smile, (SELECT cry FROM hw WHERE emotion = 'bias') AS b_cry, (SELECT angry FROM hw WHERE emotion = 'bias') AS b_angry, (SELECT scared FROM hw WHERE emotion = 'bias') AS b_scared, (SELECT surprised FROM hw WHERE emotion = 'bias') AS b_surprised, (SELECT sick FROM hw WHERE emotion = 'bias') AS b_sick, (SELECT heart FROM hw WHERE emotion = 'bias') AS b_heart, (SELECT starstruck FROM hw WHERE emotion = 'bias') AS b_starstruck, (SELECT thinking FROM hw WHERE emotion = 'bias') AS b_thinking, (SELECT neutral_face FROM hw WHERE emotion = 'bias') AS b_neutral_face),
hz AS (SELECT doc_id, (smile + b_smile) AS z_smile, (cry + b_cry) AS z_cry, (angry + b_angry) AS z_angry, (scared + b_scared) AS z_scared, (surprised + b_surprised) AS z_surprised, (sick + b_sick) AS z_sick, (heart + b_heart) AS z_heart, (starstruck + b_starstruck) AS z_starstruck, (thinking + b_thinking) AS z_thinking, (neutral_face + b_neutral_face) AS z_neutral_face FROM hd CROSS JOIN hb),
hp AS (SELECT hz.doc_id, emo.j, emo.emoji, 1 / (1 + exp(-CASE emo.j WHEN 0 THEN z_smile WHEN 1 THEN z_cry WHEN 2 THEN z_angry WHEN 3 THEN z_scared WHEN 4 THEN z_surprised WHEN 5 THEN z_sick WHEN 6 THEN z_heart WHEN 7 THEN z_starstruck WHEN 8 THEN z_thinking WHEN 9 THEN z_neutral_face END)) AS p FROM hz CROSS JOIN emo),
pc AS (SELECT doc_id, j, emoji, p, round_even(100 * round_even(p, 15), 4) AS pct FROM hp),
best AS (SELECT doc_id, emoji AS best, pct FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY pct DESC, j) AS r FROM pc) WHERE r = 1),
ans AS (SELECT row_id AS doc_id, coalesce(smile, 0)::INT AS smile, coalesce(cry, 0)::INT AS cry, coalesce(angry, 0)::INT AS angry, coalesce(scared, 0)::INT AS scared, coalesce(surprised, 0)::INT AS surprised, coalesce(sick, 0)::INT AS sick, coalesce(heart, 0)::INT AS heart, coalesce(starstruck, 0)::INT AS starstruck, coalesce(thinking, 0)::INT AS thinking, coalesce(neutral_face, 0)::INT AS neutral_face FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY labelled_at DESC, answer_id DESC) AS r FROM emoji_answers) WHERE r = 1),
ans_long AS (SELECT a.doc_id, emo.j, emo.emoji, CASE emo.j WHEN 0 THEN a.smile WHEN 1 THEN a.cry WHEN 2 THEN a.angry WHEN 3 THEN a.scared WHEN 4 THEN a.surprised WHEN 5 THEN a.sick WHEN 6 THEN a.heart WHEN 7 THEN a.starstruck WHEN 8 THEN a.thinking WHEN 9 THEN a.neutral_face END AS y FROM ans a CROSS JOIN emo),
g AS (SELECT pc.emoji, CASE WHEN pc.p > 0.5 THEN 1 ELSE 0 END AS pred, al.y FROM pc JOIN ans_long al USING (doc_id, j))
SELECT emoji, round_even(100.0 * count(*) FILTER (WHERE pred = y) / count(*), 1)::DOUBLE AS accuracy, round_even(100.0 * count(*) FILTER (WHERE y = 1) / count(*), 1)::DOUBLE AS answer_share, round_even(100.0 * count(*) FILTER (WHERE pred = 1) / count(*), 1)::DOUBLE AS pred_share FROM g GROUP BY emoji;
