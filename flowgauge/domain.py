"""Column names, value domains and thresholds for the traffic data, shared by all jobs."""

SEED = 42

# Columns of an hourly station reading, in source order.
SOURCE_COLUMNS = (
    "holiday",
    "temp",
    "rain_1h",
    "snow_1h",
    "clouds_all",
    "weather_main",
    "weather_description",
    "date_time",
    "traffic_volume",
)
REQUIRED_SOURCE_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name != "holiday")
WEATHER_MEASURES = ("temp", "rain_1h", "snow_1h", "clouds_all")
NO_HOLIDAY = "None"

# Input features, in the order every model expects.
FEATURES = (
    "temp",
    "rain_1h",
    "snow_1h",
    "clouds_all",
    "hour",
    "month",
    "day_of_week",
    "is_weekend",
    "is_holiday",
    "weather_main",
    "lag_1h_volume",
    "lag_24h_volume",
    "lag_168h_volume",
    "rolling_3h_volume",
    "rolling_24h_volume",
)
WEATHER = "weather_main"
NUMERIC_FEATURES = tuple(name for name in FEATURES if name != WEATHER)

# Lag offsets and rolling window sizes, in time steps.
LAGS = {"lag_1h_volume": 1, "lag_24h_volume": 24, "lag_168h_volume": 168}
ROLLING_MEANS = {"rolling_3h_volume": 3, "rolling_24h_volume": 24}
HISTORY_FEATURES = (*LAGS, *ROLLING_MEANS)
LONGEST_LAG = max(LAGS.values())

# The weather conditions that stations and clients may report.
KNOWN_WEATHER = (
    "Clear",
    "Clouds",
    "Drizzle",
    "Fog",
    "Haze",
    "Mist",
    "Rain",
    "Smoke",
    "Snow",
    "Squall",
    "Thunderstorm",
)

# The (min, max) range that the scoring service accepts for each numeric feature.
ALLOWED_RANGES = {
    "temp": (230, 320),
    "rain_1h": (0, 60),
    "snow_1h": (0, 1),
    "clouds_all": (0, 100),
    "hour": (0, 23),
    "month": (1, 12),
    "day_of_week": (0, 6),
    "is_weekend": (0, 1),
    "is_holiday": (0, 1),
    **dict.fromkeys(HISTORY_FEATURES, (0, 8000)),
}

# Binary classification task: predict whether hourly volume is at least HIGH_TRAFFIC_VOLUME vehicles.
TASK_TYPE = "classification"
TARGET = "high_traffic"
TARGET_SOURCE = "traffic_volume"
HIGH_TRAFFIC_VOLUME = 3800
CLASS_NAMES = ("normal traffic", "high traffic")

REFERENCE_BATCH = "reference"
FIRST_VERSION = "1.0.0"

# Names of the candidate models, as they appear in selection reports.
BASELINE_MODEL = "dummy_most_frequent"
EXTRA_TREES_MODEL = "extra_trees_balanced"
DEFAULT_MODEL = "hist_gradient_boosting_default"
TUNED_MODEL = "hist_gradient_boosting_tuned"
VOTING_MODEL = "soft_voting_ensemble"

# Tunable gradient boosting hyperparameters, set to the default model's values.
BOOSTING_PARAMS = {
    "max_iter": 320,
    "learning_rate": 0.06,
    "max_leaf_nodes": 31,
    "l2_regularization": 0.0,
    "class_weight": "balanced",
}
