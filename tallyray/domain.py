"""Shared constants for the post and X-ray studies."""

# Post columns: categorical features, all features in model input order, and outcome metrics.
CATEGORICAL_FEATURES = (
    "type",
    "category",
    "post_month",
    "post_weekday",
    "post_hour",
    "paid",
)
LIKES_COLUMN = "page_total_likes"
FEATURES = (LIKES_COLUMN, *CATEGORICAL_FEATURES)
TARGET = "total_interactions"
OUTCOMES = ("total_reach", TARGET)

# Category values with too few posts to model.
RARE_CATEGORIES = {"post_hour": (1, 15, 16, 17, 18, 19, 20, 22, 23), "type": (3,)}

# Random seeds for the main split and the repeated holdouts.
MAIN_SEED = 42
REGRESSION_HOLDOUT_SEEDS = (45, 21, 2025)
CLASSIFIER_HOLDOUT_SEEDS = (0, 1, 2)

# Lung classes: the label for each upload folder, and the display names in label order.
CLASS_FOLDERS = {"normal": 0, "covid": 1, "pneumonia": 2, "otherInfection": 3}
CLASS_NAMES = ("Normal", "COVID", "Pneumonia", "Opacity")

# Side length and maximum pixel value of the square grayscale input used by every model.
IMAGE_SIZE = 64
MAX_PIXEL_VALUE = 255
