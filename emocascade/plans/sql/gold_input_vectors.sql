SELECT row_id AS doc_id, [example_very_unclear::INT, admiration::INT, amusement::INT, anger::INT, annoyance::INT, approval::INT, caring::INT, confusion::INT, curiosity::INT, desire::INT, disappointment::INT, disapproval::INT, disgust::INT, embarrassment::INT, excitement::INT, fear::INT, gratitude::INT, grief::INT, joy::INT, love::INT, nervousness::INT, optimism::INT, pride::INT, realization::INT, relief::INT, remorse::INT, sadness::INT, surprise::INT] AS x FROM annotations WHERE row_id IN (SELECT row_id FROM emoji_answers) AND example_very_unclear IS NOT NULL AND admiration IS NOT NULL AND amusement IS NOT NULL AND anger IS NOT NULL AND annoyance IS NOT NULL AND approval IS NOT NULL AND caring IS NOT NULL AND confusion IS NOT NULL AND curiosity IS NOT NULL AND desire IS NOT NULL AND disappointment IS NOT NULL AND disapproval IS NOT NULL AND disgust IS NOT NULL AND embarrassment IS NOT NULL AND excitement IS NOT NULL AND fear IS NOT NULL AND gratitude IS NOT NULL AND grief IS NOT NULL AND joy IS NOT NULL AND love IS NOT NULL AND nervousness IS NOT NULL AND optimism IS NOT NULL AND pride IS NOT NULL AND realization IS NOT NULL AND relief IS NOT NULL AND remorse IS NOT NULL AND sadness IS NOT NULL AND surprise IS NOT NULL AND neutral IS NOT NULL;
