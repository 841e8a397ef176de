"""Machine learning models trained on the reviews."""

SEED = 7
# Fallback star rating to predict when there is no training data.
MIDDLE_STARS = 3.0
