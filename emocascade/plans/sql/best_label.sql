WITH lbl AS (SELECT * FROM (VALUES (0, 'admiration'), (1, 'amusement'), (2, 'anger'), (3, 'annoyance'), (4, 'approval'), (5, 'caring'), (6, 'confusion'), (7, 'curiosity'), (8, 'desire'), (9, 'disappointment'), (10, 'disapproval'), (11, 'disgust'), (12, 'embarrassment'), (13, 'excitement'), (14, 'fear'), (15, 'gratitude'), (16, 'grief'), (17, 'joy'), (18, 'love'), (19, 'nervousness'), (20, 'optimism'), (21, 'pride'), (22, 'realization'), (23, 'relief'), (24, 'remorse'), (25, 'sadness'), (26, 'surprise'), (27, 'neutral')) v(i, label)),
gold AS (SELECT a.row_id AS doc_id, l.label, CASE l.i WHEN 0 THEN a.admiration WHEN 1 THEN a.amusement WHEN 2 THEN a.anger WHEN 3 THEN a.annoyance WHEN 4 THEN a.approval WHEN 5 THEN a.caring WHEN 6 THEN a.confusion WHEN 7 THEN a.curiosity WHEN 8 THEN a.desire WHEN 9 THEN a.disappointment WHEN 10 THEN a.disapproval WHEN 11 THEN a.disgust WHEN 12 THEN a.embarrassment WHEN 13 THEN a.excitement WHEN 14 THEN a.fear WHEN 15 THEN a.gratitude WHEN 16 THEN a.grief WHEN 17 THEN a.joy WHEN 18 THEN a.love WHEN 19 THEN a.nervousness WHEN 20 THEN a.optimism WHEN 21 THEN a.pride WHEN 22 THEN a.realization WHEN 23 THEN a.relief WHEN 24 THEN a.remorse WHEN 25 THEN a.sadness WHEN 26 THEN a.surprise WHEN 27 THEN a.neutral END::DOUBLE AS score FROM annotations a CROSS JOIN lbl l WHERE a.row_id IN (SELECT row_id FROM emoji_answers) AND a.admiration IS NOT NULL AND a.amusement IS NOT NULL AND a.anger IS NOT NULL AND a.annoyance IS NOT NULL AND a.approval IS NOT NULL AND a.caring IS NOT NULL AND a.confusion IS NOT NULL AND a.curiosity IS NOT NULL AND a.desire IS NOT NULL AND a.disappointment IS NOT NULL AND a.disapproval IS NOT NULL AND a.disgust IS NOT NULL AND a.embarrassment IS NOT NULL AND a.excitement IS NOT NULL AND a.fear IS NOT NULL AND a.gratitude IS NOT NULL AND a.grief IS NOT NULL AND a.joy IS NOT NULL AND a.love IS NOT NULL AND a.nervousness IS NOT NULL AND a.optimism IS NOT NULL AND a.pride IS NOT NULL AND a.realization IS NOT NULL AND a.relief IS NOT NULL AND a.remorse IS NOT NULL AND a.sadness IS NOT NULL AND a.surprise IS NOT NULL AND a.neutral IS NOT NULL),
hw AS (SELECT * FROM head_weights),
emo AS (SELECT * FROM (VALUES (0, 'smile'), (1, 'cry'), (2, 'angry'), (3, 'scared'), (4, 'surprised'), (5, 'sick'), (6, 'heart'), (7, 'starstruck'), (8, 'thinking'), (9, 'neutral_face')) v(j, emoji)),
hd AS (SELECT v.doc_id, sum(v.score * hw.smile) AS smile , sum(v.score * hw.cry) AS cry , sum(v.score * hw.angry) AS angry , sum(v.score * hw.scared) AS scared , sum(v.score * hw.surprised) AS surprised , sum(v.score * hw.sick) AS sick , sum(v.score * hw.heart) AS heart , sum(v.score * hw.starstruck) AS starstruck , sum(v.score * hw.thinking) AS thinking , sum(v.score * hw.neutral_face) AS neutral_face FROM gold v JOIN hw ON hw.emotion = v.label GROUP BY v.doc_id),
hb AS (SELECT (SELECT smile FROM hw WHERE emotion = 'bias') AS b_smile, (SELECT cry FROM hw WHERE emotion = 'bias') AS b_cry, (SELECT angry FROM hw WHERE emotion = 'bias') AS b_angry, (SELECT scared FROM hw WHERE emotion = 'bias') AS b_scared, (SELECT surprised FROM hw WHERE emotion = 'bias') AS b_surprised, (SELECT sick FROM hw WHERE emotion = 'bias') AS b_sick, (SELECT heart FROM hw WHERE emotion = 'bias') AS b_heart, (SELECT starstruck FROM hw WHERE emotion = 'bias') AS b_starstruck, (SELECT thinking FROM hw WHERE emotion = 'bias') AS b_thinking, (SELECT neutral_face FROM hw WHERE emotion = 'bias') AS b_neutral_face),
hz AS (SELECT doc_id, (smile + b_smile) AS z_smile, (cry + b_cry) AS z_cry, (angry + b_angry) AS z_angry, (scared + b_scared) AS z_scared, (surprised + b_surprised) AS z_surprised, (sick + b_sick) AS z_sick, (heart + b_heart) AS z_heart, (starstruck + b_starstruck) AS z_starstruck, (thinking + b_thinking) AS z_thinking, (neutral_face + b_neutral_face) AS z_neutral_face FROM hd CROSS JOIN hb),
hp AS (SELECT hz.doc_id, emo.j, emo.emoji, 1 / (1 + exp(-CASE emo.j WHEN 0 THEN z_smile WHEN 1 THEN z_cry WHEN 2 THEN z_angry WHEN 3 THEN z_scared WHEN 4 THEN z_surprised WHEN 5 THEN z_sick WHEN 6 THEN z_heart WHEN 7 THEN z_starstruck WHEN 8 THEN z_thinking WHEN 9 THEN z_neutral_face END)) AS p FROM hz CROSS JOIN emo),
pc AS (SELECT doc_id, j, emoji, p, round_even(100 * round_even(p, 15), 4) AS pct FROM hp),
best AS (SELECT doc_id, emoji AS best, pct FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY pct DESC, j) AS r FROM pc) WHERE r = 1)
SELECT doc_id, best, pct FROM best;
