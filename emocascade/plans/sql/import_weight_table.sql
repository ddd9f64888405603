WITH emo AS (SELECT * FROM (VALUES (0, 'smile'), (1, 'cry'), (2, 'angry'), (3, 'scared'), (4, 'surprised'), (5, 'sick'), (6, 'heart'), (7, 'starstruck'), (8, 'thinking'), (9, 'neutral_face')) v(j, emoji))
SELECT emo.emoji, CASE WHEN hw.emotion IN ('admiration', 'amusement', 'anger', 'annoyance', 'approval', 'caring', 'confusion', 'curiosity', 'desire', 'disappointment', 'disapproval', 'disgust', 'embarrassment', 'excitement', 'fear', 'gratitude', 'grief', 'joy', 'love', 'nervousness', 'optimism', 'pride', 'realization', 'relief', 'remorse', 'sadness', 'surprise', 'neutral') THEN hw.emotion ELSE 'bias' END AS parameter, CASE emo.j WHEN 0 THEN hw.smile WHEN 1 THEN hw.cry WHEN 2 THEN hw.angry WHEN 3 THEN hw.scared WHEN 4 THEN hw.surprised WHEN 5 THEN hw.sick WHEN 6 THEN hw.heart WHEN 7 THEN hw.starstruck WHEN 8 THEN hw.thinking WHEN 9 THEN hw.neutral_face END::DOUBLE AS value FROM head_weights hw CROSS JOIN emo;
