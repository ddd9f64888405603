WITH ans AS (SELECT row_id AS doc_id, coalesce(smile, 0)::INT AS smile, coalesce(cry, 0)::INT AS cry, coalesce(angry, 0)::INT AS angry, coalesce(scared, 0)::INT AS scared, coalesce(surprised, 0)::INT AS surprised, coalesce(sick, 0)::INT AS sick, coalesce(heart, 0)::INT AS heart, coalesce(starstruck, 0)::INT AS starstruck, coalesce(thinking, 0)::INT AS thinking, coalesce(neutral_face, 0)::INT AS neutral_face FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY labelled_at DESC, answer_id DESC) AS r FROM emoji_answers) WHERE r = 1),
emo AS (SELECT * FROM (VALUES (0, 'smile'), (1, 'cry'), (2, 'angry'), (3, 'scared'), (4, 'surprised'), (5, 'sick'), (6, 'heart'), (7, 'starstruck'), (8, 'thinking'), (9, 'neutral_face')) v(j, emoji)),
ans_long AS (SELECT a.doc_id, emo.j, emo.emoji, CASE emo.j WHEN 0 THEN a.smile WHEN 1 THEN a.cry WHEN 2 THEN a.angry WHEN 3 THEN a.scared WHEN 4 THEN a.surprised WHEN 5 THEN a.sick WHEN 6 THEN a.heart WHEN 7 THEN a.starstruck WHEN 8 THEN a.thinking WHEN 9 THEN a.neutral_face END AS y FROM ans a CROSS JOIN emo),
lp AS (SELECT *, CASE WHEN y = 1 AND coalesce(sum(y) OVER (PARTITION BY emoji ORDER BY doc_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) < 3 THEN 'validation' ELSE 'train' END AS split FROM ans_long)
SELECT emoji, doc_id, y, split FROM lp;
