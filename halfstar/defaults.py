"""Default settings for a rating study. Every job accepts them as parameters."""

from fractions import Fraction

SEED = 1

# Holdout fractions. The test fraction applies to the rows left after the validation split.
VALIDATION_FRACTION = Fraction(1, 10)
TEST_FRACTION = Fraction(1, 5)

# The rating scale, in stars.
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5

# Rankings list the TOP_K titles among those with strictly more than POPULAR_MIN_RATINGS ratings.
TOP_K = 5
POPULAR_MIN_RATINGS = 100

HISTOGRAM_BINS = 30
SMOOTHING_SPAN = 0.75

# Regularization parameter of the bias model, and its tuning grid 3, 3.5, ..., 15.
REG_PARAM = 14.0
REG_PARAM_GRID = tuple(3 + step / 2 for step in range(25))

N_FOLDS = 5

# Tuning grid (ranks and L2 penalties) and iteration counts for the factor model.
FACTOR_RANKS = (10, 20, 30)
FACTOR_REG_PARAMS = (0.05, 0.1)
TUNING_ITERATIONS = 10
TRAINING_ITERATIONS = 20

# A model qualifies for release when its validation RMSE is below this threshold.
TARGET_RMSE = 0.8649
