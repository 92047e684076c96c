"""Column names and labels of the housing data."""

# Training features: maps each column name to the name used in raw CSV headers, inference requests and stored weights.
FEATURE_HEADERS = {
    "med_inc": "MedInc",
    "house_age": "HouseAge",
    "ave_rooms": "AveRooms",
    "ave_bedrms": "AveBedrms",
    "population": "Population",
    "ave_occup": "AveOccup",
    "latitude": "Latitude",
    "longitude": "Longitude",
}
FEATURES = tuple(FEATURE_HEADERS)
TARGET = "target"
TARGET_HEADER = "MedHouseVal"

# The training target is the price divided by this value.
PRICE_UNIT = 100_000

# Columns of the headerless evaluation files, in file order. Price requests contain the same nine values.
HOLDOUT_FEATURES = (
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
)
HOLDOUT_TARGET = "median_house_value"
HOLDOUT_COLUMNS = (*HOLDOUT_FEATURES, HOLDOUT_TARGET)

# Scoring service routes.
PRICE_ROUTES = ("/v1/predict", "/api/v1/predict")
INFERENCE_ROUTES = ("/v1/infer", "/api/v1/infer")
INTERNAL_ROUTES = ("/predict",)

# The registered model served on the inference routes.
SERVED_MODEL = "home_value_main"
