WITH words AS (SELECT row_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]+(?:''[\p{L}\p{N}_]+)?') AS w FROM annotations),
phrases AS (SELECT DISTINCT row_id, unnest(w || list_transform(range(1, len(w)), lambda k: w[k] || ' ' || w[k + 1]) || list_transform(range(1, len(w) - 1), lambda k: w[k] || ' ' || w[k + 1] || ' ' || w[k + 2])) AS phrase FROM words),
cells AS (UNPIVOT (SELECT row_id, admiration, amusement, anger, annoyance, approval, caring, confusion, curiosity, desire, disappointment, disapproval, disgust, embarrassment, excitement, fear, gratitude, grief, joy, love, nervousness, optimism, pride, realization, relief, remorse, sadness, surprise, neutral FROM annotations) ON admiration, amusement, anger, annoyance, approval, caring, confusion, curiosity, desire, disappointment, disapproval, disgust, embarrassment, excitement, fear, gratitude, grief, joy, love, nervousness, optimism, pride, realization, relief, remorse, sadness, surprise, neutral INTO NAME label VALUE y),
sizes AS (SELECT label, sum(y) AS p, sum(1 - y) AS q FROM cells GROUP BY label HAVING sum(y) > 0 AND sum(1 - y) > 0),
counts AS (SELECT label, phrase, sum(y)::BIGINT AS pos_docs, sum(1 - y)::BIGINT AS neg_docs FROM phrases JOIN cells USING (row_id) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY pos_docs * q - neg_docs * p DESC, phrase) AS rank FROM counts JOIN sizes USING (label))
SELECT label, rank::INT AS rank, phrase, pos_docs, neg_docs, pos_docs / p - neg_docs / q AS lift FROM ranked WHERE rank <= 20;
