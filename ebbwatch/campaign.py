"""Default calendar, seeds and sizes for the retention campaign jobs."""

from ebbwatch.functions.months import month_range

# The month whose customers are contacted; also the last month that the extracts cover.
PREDICTION_MONTH = 202109
TEST_MONTHS = (202106, 202107)
LAST_TEST_MONTH = TEST_MONTHS[-1]

# Months excluded from features because many of their columns were delivered as zeros.
FAULTY_MONTHS = (201910, 202006)

TRAIN_MONTHS = tuple(
    month for month in month_range(201901, 202002) if month not in FAULTY_MONTHS
)
TUNING_MONTHS = month_range(202009, 202101)
VALIDATION_MONTH = 202102

SAMPLING_SEED = 773767
MODEL_SEEDS = (259621, 282917, 413417, 773767, 290827)

# Fraction of non-churners kept when undersampling a training set.
NON_CHURN_SAMPLE_FRACTION = 0.1
NOISE_COLUMN_COUNT = 5
CONTACT_BUDGET = 11500

# Candidates have back-test scores; finalists are the subset that also scored the prediction month.
CANDIDATE_EXPERIMENTS = tuple(f"exp_{number:02d}" for number in range(1, 12))
FINALIST_EXPERIMENTS = ("exp_02", "exp_03", "exp_08", "exp_11")


def get_model_seeds(count: int) -> tuple[int, ...]:
    """Return ``count`` distinct seeds, starting with ``MODEL_SEEDS``."""
    first_extra_seed = max(MODEL_SEEDS) + 1
    return (*MODEL_SEEDS, *range(first_extra_seed, first_extra_seed + count))[:count]
