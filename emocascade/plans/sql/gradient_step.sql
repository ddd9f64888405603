WITH docs AS (SELECT row_id AS doc_id, coalesce(text, '') AS text FROM annotations),
words AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+(?:''[\p{L}\p{N}_]+)?') AS w FROM docs),
terms AS (SELECT doc_id, CASE WHEN len(w) >= 2 THEN w || [''] || list_transform(range(1, len(w) - 1), lambda k: w[k] || ' ' || w[k + 1]) ELSE w END AS t FROM words),
occ AS (SELECT doc_id, len(t) AS n_terms, unnest(t) AS term FROM terms),
tf AS (SELECT doc_id, term, count(*) AS cnt, any_value(n_terms) AS n_terms, count(*) / any_value(n_terms) AS tf FROM occ GROUP BY doc_id, term),
df AS (SELECT term, count(DISTINCT doc_id) AS df FROM occ GROUP BY term),
idf AS (SELECT term, df, ln((SELECT count(*) FROM annotations)::DOUBLE / (1 + df)) AS idf FROM df),
x AS (SELECT tf.doc_id, tf.term, tf.tf * idf.idf AS x FROM tf JOIN idf USING (term)),
tgt AS (SELECT doc_id, label, y FROM (SELECT row_id AS doc_id, admiration::INT AS admiration, amusement::INT AS amusement, anger::INT AS anger, annoyance::INT AS annoyance, approval::INT AS approval, caring::INT AS caring, confusion::INT AS confusion, curiosity::INT AS curiosity, desire::INT AS desire, disappointment::INT AS disappointment, disapproval::INT AS disapproval, disgust::INT AS disgust, embarrassment::INT AS embarrassment, example_very_unclear::INT AS example_very_unclear, excitement::INT AS excitement, fear::INT AS fear, gratitude::INT AS gratitude, joy::INT AS joy, grief::INT AS grief, love::INT AS love, nervousness::INT AS nervousness, optimism::INT AS optimism, pride::INT AS pride, realization::INT AS realization, relief::INT AS relief, remorse::INT AS remorse, sadness::INT AS sadness, surprise::INT AS surprise, neutral::INT AS neutral FROM annotations) UNPIVOT (y FOR label IN (admiration, amusement, anger, annoyance, approval, caring, confusion, curiosity, desire, disappointment, disapproval, disgust, embarrassment, example_very_unclear, excitement, fear, gratitude, joy, grief, love, nervousness, optimism, pride, realization, relief, remorse, sadness, surprise, neutral))),
rk AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY doc_id) AS pos, coalesce(sum(1 - y) OVER (PARTITION BY label ORDER BY doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_neg, sum(y) OVER (PARTITION BY label) AS n_pos FROM tgt),
smp AS (SELECT label, doc_id, y, pos FROM rk WHERE before_neg <= n_pos),
spl AS (SELECT s.label, s.doc_id, s.y, CASE WHEN s.pos <= floor(0.2::DOUBLE * c.n) THEN 'validation' ELSE 'train' END AS split FROM smp s JOIN (SELECT label, count(*) AS n FROM smp GROUP BY label) c USING (label))
SELECT sp.label, x.term, -0.01 * sum(x.x * (0.5 - sp.y) / (0.25 + 1e-7)) / (SELECT count(*) FROM annotations) AS weight FROM spl sp JOIN x USING (doc_id) WHERE sp.split = 'train' GROUP BY sp.label, x.term;
