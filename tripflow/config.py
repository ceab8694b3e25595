"""Business constants of the trip lakehouse.

Thresholds and model parameters are frozen dataclasses so that a job can be
run with other values without editing code; the defaults are the values the
cleaning rules, the route table and the models are defined with.
"""

from __future__ import annotations

from dataclasses import dataclass

# Kilometres in one statute mile.
KM_PER_MILE = 1.60934

# Mean Earth radius in miles, used by the great-circle distance.
EARTH_RADIUS_MILES = 3958.8

# Fleets whose trip files the batch and stream jobs understand.
FLEETS = ("yellow", "green")

# Model features, in the order the models are trained and scored with.
FEATURES = (
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "hour",
    "day_of_week",
    "month_num",
    "is_weekend",
    "fleet_int",
)

# Labels of the two regressors.
LABELS = ("fare_amount", "duration_min")


@dataclass(frozen=True)
class CleaningRules:
    """Inclusive bounds of the nine validity rules shared by batch and stream."""

    min_distance_miles: float = 0.18
    max_distance_miles: float = 100.0
    min_fare_usd: float = 3.0
    max_fare_usd: float = 600.0
    min_duration_min: float = 1.0
    max_duration_min: float = 300.0
    max_zone_id: int = 263


@dataclass(frozen=True)
class RouteParams:
    """Route statistics: how many trips make a route known, and the fallback distance."""

    min_trips: int = 5
    fallback_miles: float = 5.0


@dataclass(frozen=True)
class ModelParams:
    """Gradient-boosted tree settings and the train/test split.

    ``min_leaf_rows`` keeps a leaf from resting on a few odd trips, such as one
    with a clock error whose month no other training row has; a model would
    carry that over to every trip of that month.
    """

    max_iter: int = 50
    max_depth: int = 5
    subsampling_rate: float = 0.8
    step_size: float = 0.1
    train_ratio: float = 0.8
    seed: int = 42
    checkpoint_interval: int = 10
    min_leaf_rows: int = 50


@dataclass(frozen=True)
class Floors:
    """Business floors applied to model predictions before they are shown."""

    fare_usd: float = 3.0
    duration_min: float = 1.0


DEFAULT_RULES = CleaningRules()
DEFAULT_ROUTES = RouteParams()
DEFAULT_MODEL = ModelParams()
DEFAULT_FLOORS = Floors()
