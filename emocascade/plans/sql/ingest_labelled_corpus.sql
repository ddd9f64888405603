SELECT row_id AS doc_id, comment_id, coalesce(text, '') AS text, CASE WHEN example_very_unclear IN (0, 1) AND admiration IN (0, 1) AND amusement IN (0, 1) AND anger IN (0, 1) AND annoyance IN (0, 1) AND approval IN (0, 1) AND caring IN (0, 1) AND confusion IN (0, 1) AND curiosity IN (0, 1) AND desire IN (0, 1) AND disappointment IN (0, 1) AND disapproval IN (0, 1) AND disgust IN (0, 1) AND embarrassment IN (0, 1) AND excitement IN (0, 1) AND fear IN (0, 1) AND gratitude IN (0, 1) AND grief IN (0, 1) AND joy IN (0, 1) AND love IN (0, 1) AND nervousness IN (0, 1) AND optimism IN (0, 1) AND pride IN (0, 1) AND realization IN (0, 1) AND relief IN (0, 1) AND remorse IN (0, 1) AND sadness IN (0, 1) AND surprise IN (0, 1) AND neutral IN (0, 1) THEN 'ok' WHEN example_very_unclear IS NULL AND admiration IS NULL AND amusement IS NULL AND anger IS NULL AND annoyance IS NULL AND approval IS NULL AND caring IS NULL AND confusion IS NULL AND curiosity IS NULL AND desire IS NULL AND disappointment IS NULL AND disapproval IS NULL AND disgust IS NULL AND embarrassment IS NULL AND excitement IS NULL AND fear IS NULL AND gratitude IS NULL AND grief IS NULL AND joy IS NULL AND love IS NULL AND nervousness IS NULL AND optimism IS NULL AND pride IS NULL AND realization IS NULL AND relief IS NULL AND remorse IS NULL AND sadness IS NULL AND surprise IS NULL AND neutral IS NULL THEN 'unlabelled' ELSE 'invalid' END AS status FROM annotations;
