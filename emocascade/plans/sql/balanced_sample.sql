WITH tgt AS (SELECT doc_id, label, y FROM (SELECT row_id AS doc_id, admiration::INT AS admiration, amusement::INT AS amusement, anger::INT AS anger, annoyance::INT AS annoyance, approval::INT AS approval, caring::INT AS caring, confusion::INT AS confusion, curiosity::INT AS curiosity, desire::INT AS desire, disappointment::INT AS disappointment, disapproval::INT AS disapproval, disgust::INT AS disgust, embarrassment::INT AS embarrassment, example_very_unclear::INT AS example_very_unclear, excitement::INT AS excitement, fear::INT AS fear, gratitude::INT AS gratitude, joy::INT AS joy, grief::INT AS grief, love::INT AS love, nervousness::INT AS nervousness, optimism::INT AS optimism, pride::INT AS pride, realization::INT AS realization, relief::INT AS relief, remorse::INT AS remorse, sadness::INT AS sadness, surprise::INT AS surprise, neutral::INT AS neutral FROM annotations) UNPIVOT (y FOR label IN (admiration, amusement, anger, annoyance, approval, caring, confusion, curiosity, desire, disappointment, disapproval, disgust, embarrassment, example_very_unclear, excitement, fear, gratitude, joy, grief, love, nervousness, optimism, pride, realization, relief, remorse, sadness, surprise, neutral)))
SELECT label, doc_id, y FROM (SELECT *, row_number() OVER (PARTITION BY label, y ORDER BY doc_id) AS r, least(sum(y) OVER (PARTITION BY label), sum(1 - y) OVER (PARTITION BY label)) AS q FROM tgt) WHERE r <= q;
