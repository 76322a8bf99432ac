"""Models that impute missing values in the venue directory.

Each model takes rows with a nullable ``label`` and an ``is_test`` flag. It is trained on the labelled non-test
rows and saved, and the saved model is then used to score all rows.
"""

IS_TRAINING_ROW = "label IS NOT NULL AND NOT is_test"

# Floating-point sums vary slightly with summation order. Round scores to this many digits for reproducibility.
SCORE_DIGITS = 6
