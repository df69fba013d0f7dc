SELECT image_id, prediction, list_max(probabilities) AS probability FROM ({{scored_digits}})
