WITH ans AS (SELECT row_id AS doc_id, coalesce(smile, 0)::INT AS smile, coalesce(cry, 0)::INT AS cry, coalesce(angry, 0)::INT AS angry, coalesce(scared, 0)::INT AS scared, coalesce(surprised, 0)::INT AS surprised, coalesce(sick, 0)::INT AS sick, coalesce(heart, 0)::INT AS heart, coalesce(starstruck, 0)::INT AS starstruck, coalesce(thinking, 0)::INT AS thinking, coalesce(neutral_face, 0)::INT AS neutral_face FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY labelled_at DESC, answer_id DESC) AS r FROM emoji_answers) WHERE r = 1)
SELECT doc_id, [smile, cry, angry, scared, surprised, sick, heart, starstruck, thinking, neutral_face] AS y FROM ans;
