WITH cells AS (UNPIVOT (SELECT comment_id, coalesce('r' || rater_id, 'row' || row_id) AS rater, example_very_unclear, admiration, amusement, anger, annoyance, approval, caring, confusion, curiosity, desire, disappointment, disapproval, disgust, embarrassment, excitement, fear, gratitude, grief, joy, love, nervousness, optimism, pride, realization, relief, remorse, sadness, surprise, neutral FROM annotations) ON example_very_unclear, admiration, amusement, anger, annoyance, approval, caring, confusion, curiosity, desire, disappointment, disapproval, disgust, embarrassment, excitement, fear, gratitude, grief, joy, love, nervousness, optimism, pride, realization, relief, remorse, sadness, surprise, neutral INTO NAME label VALUE y),
counts AS (SELECT comment_id, label, count(DISTINCT rater) AS n_raters, count(DISTINCT rater) FILTER (WHERE y = 1) AS n_marked FROM cells GROUP BY ALL)
SELECT comment_id, label, n_raters, n_marked, CASE WHEN 2 * n_marked > n_raters THEN 1 ELSE 0 END AS majority FROM counts;
