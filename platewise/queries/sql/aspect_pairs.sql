SELECT * EXCLUDE (neg_score, negated)
FROM $paired_mentions
