SELECT user_id, business_id, city, state, rank, score
FROM $local_candidates
WHERE choice = 1 AND rank <= 8
