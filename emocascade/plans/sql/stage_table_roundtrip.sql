WITH ans AS (SELECT row_id AS doc_id, coalesce(smile, 0)::INT AS smile, coalesce(cry, 0)::INT AS cry, coalesce(angry, 0)::INT AS angry, coalesce(scared, 0)::INT AS scared, coalesce(surprised, 0)::INT AS surprised, coalesce(sick, 0)::INT AS sick, coalesce(heart, 0)::INT AS heart, coalesce(starstruck, 0)::INT AS starstruck, coalesce(thinking, 0)::INT AS thinking, coalesce(neutral_face, 0)::INT AS neutral_face FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY labelled_at DESC, answer_id DESC) AS r FROM emoji_answers) WHERE r = 1)
SELECT a.row_id AS doc_id, [a.admiration::DOUBLE, a.amusement::DOUBLE, a.anger::DOUBLE, a.annoyance::DOUBLE, a.approval::DOUBLE, a.caring::DOUBLE, a.confusion::DOUBLE, a.curiosity::DOUBLE, a.desire::DOUBLE, a.disappointment::DOUBLE, a.disapproval::DOUBLE, a.disgust::DOUBLE, a.embarrassment::DOUBLE, a.excitement::DOUBLE, a.fear::DOUBLE, a.gratitude::DOUBLE, a.grief::DOUBLE, a.joy::DOUBLE, a.love::DOUBLE, a.nervousness::DOUBLE, a.optimism::DOUBLE, a.pride::DOUBLE, a.realization::DOUBLE, a.relief::DOUBLE, a.remorse::DOUBLE, a.sadness::DOUBLE, a.surprise::DOUBLE, a.neutral::DOUBLE] AS x, [ans.smile, ans.cry, ans.angry, ans.scared, ans.surprised, ans.sick, ans.heart, ans.starstruck, ans.thinking, ans.neutral_face] AS y FROM annotations a JOIN ans ON ans.doc_id = a.row_id WHERE a.admiration IS NOT NULL AND a.amusement IS NOT NULL AND a.anger IS NOT NULL AND a.annoyance IS NOT NULL AND a.approval IS NOT NULL AND a.caring IS NOT NULL AND a.confusion IS NOT NULL AND a.curiosity IS NOT NULL AND a.desire IS NOT NULL AND a.disappointment IS NOT NULL AND a.disapproval IS NOT NULL AND a.disgust IS NOT NULL AND a.embarrassment IS NOT NULL AND a.excitement IS NOT NULL AND a.fear IS NOT NULL AND a.gratitude IS NOT NULL AND a.grief IS NOT NULL AND a.joy IS NOT NULL AND a.love IS NOT NULL AND a.nervousness IS NOT NULL AND a.optimism IS NOT NULL AND a.pride IS NOT NULL AND a.realization IS NOT NULL AND a.relief IS NOT NULL AND a.remorse IS NOT NULL AND a.sadness IS NOT NULL AND a.surprise IS NOT NULL AND a.neutral IS NOT NULL;
