WITH cells AS (UNPIVOT (SELECT date_trunc('month', created_utc) AS month, example_very_unclear, admiration, amusement, anger, annoyance, approval, caring, confusion, curiosity, desire, disappointment, disapproval, disgust, embarrassment, excitement, fear, gratitude, grief, joy, love, nervousness, optimism, pride, realization, relief, remorse, sadness, surprise, neutral FROM annotations) ON example_very_unclear, admiration, amusement, anger, annoyance, approval, caring, confusion, curiosity, desire, disappointment, disapproval, disgust, embarrassment, excitement, fear, gratitude, grief, joy, love, nervousness, optimism, pride, realization, relief, remorse, sadness, surprise, neutral INTO NAME label VALUE y),
months AS (SELECT month, 1000 * (row_number() OVER (ORDER BY month) - 1) AS epoch FROM (SELECT DISTINCT date_trunc('month', created_utc) AS month FROM annotations)),
labels AS (SELECT DISTINCT unnest(string_split('example_very_unclear, admiration, amusement, anger, annoyance, approval, caring, confusion, curiosity, desire, disappointment, disapproval, disgust, embarrassment, excitement, fear, gratitude, grief, joy, love, nervousness, optimism, pride, realization, relief, remorse, sadness, surprise, neutral', ', ')) AS label),
history AS (SELECT label, epoch, (SELECT avg(-(y * ln(0.1) + (1 - y) * ln(0.9))) FROM cells c WHERE c.label = l.label AND c.month = m.month) AS val_bce FROM labels l CROSS JOIN months m),
checks AS (SELECT *, coalesce(round_even(val_bce, 4) >= round_even(lag(val_bce) OVER (PARTITION BY label ORDER BY epoch), 4), false) AS stops FROM history),
ends AS (SELECT label, bool_or(stops) AS stopped, coalesce(min(epoch) FILTER (WHERE stops), max(epoch)) AS epoch FROM checks GROUP BY label)
SELECT label, stopped, epoch, val_bce FROM ends JOIN history USING (label, epoch);
