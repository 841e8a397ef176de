SELECT user_id, business_id, city, state, score
FROM $local_candidates
WHERE choice = 1
