WITH candidates AS {{composite_scores}}
SELECT * FROM {{picks_from_candidates}}
