"""Immutable job configurations, saved alongside each job's output."""

from dataclasses import dataclass, field
from datetime import date, timedelta

LOCAL_ZONE = "America/Mexico_City"
LABEL = "label_activated_30d"
SEED = 42

# Names of the first-transaction classes, ordered by class index.
FUNDING_CLASSES = ("Cash_In", "SPEI", "P2P")
MEDIUM_CLASSES = ("physical", "digital")


@dataclass(frozen=True)
class CohortConfig:
    """Cohort membership and activation criteria.

    ``today`` is never read from the system clock, so reruns are reproducible.
    ``activation_types``, if set, overrides the ``activation`` rule set.
    ``busy_accounts`` lists the ledger's hot keys, so that a large join can skip sampling for
    skew; it does not affect results.
    """

    today: date
    cohort_start: date = date(2025, 1, 1)
    window_days: int = 30
    target_tx_count: int = 5
    activation_types: tuple[str, ...] | None = None
    zone: str = LOCAL_ZONE
    busy_accounts: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.window_days < 1 or self.target_tx_count < 1:
            raise ValueError("window_days and target_tx_count must be at least 1")

    @property
    def cohort_end(self) -> date:
        """First signup date excluded from the cohort, because its labels may still change."""
        return self.today - timedelta(days=self.window_days)

    @property
    def tomorrow(self) -> date:
        """Exclusive end date for signups and transactions."""
        return self.today + timedelta(days=1)


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient-boosted trees.

    All ``max_trees`` are trained by default. ``stopping_share`` enables early stopping: that
    fraction of rows is held out, and boosting stops at the first tree that fails to reduce
    validation loss.
    """

    learning_rate: float = 0.05
    max_depth: int = 5
    min_leaf_rows: int = 50
    max_trees: int = 100
    max_bins: int = 255
    stopping_share: float = 0.0
    seed: int = SEED


@dataclass(frozen=True)
class CampaignConfig:
    """Cost per contact and value per activation, in currency units."""

    contact_cost: int = 10
    activation_value: int = 150


@dataclass(frozen=True)
class RandomForestConfig:
    """Random forest hyperparameters; the default depth is the maximum that Spark supports.

    Trees are trained and applied in batches, so that no task has to hold the whole forest.
    """

    trees: int = 600
    max_depth: int = 30
    min_leaf_rows: int = 2
    trees_per_batch: int = 10
    seed: int = SEED


@dataclass(frozen=True)
class TrainingConfig:
    """Split, validation and training settings for the activation and first-transaction models.

    ``sample_pct`` below 100 fits the trees on that percentage of training users, sampled by ID
    hash. Scaling is still fitted on all training users, and every user is still scored.
    """

    label: str = LABEL
    zone: str = LOCAL_ZONE
    holdout_days: int = 14
    embargo_days: int = 3
    folds: int = 5
    sample_pct: int = 100
    lift_pcts: tuple[int, ...] = (1, 2, 5, 10)
    class_rule_set: str = "funding"
    class_names: tuple[str, ...] = FUNDING_CLASSES
    boosting: BoostingConfig = field(default_factory=BoostingConfig)

    def __post_init__(self) -> None:
        if self.folds < 1 or not 0 < self.sample_pct <= 100:
            raise ValueError(
                "folds must be at least 1 and sample_pct between 1 and 100"
            )

    @classmethod
    def from_dict(cls, values: dict) -> "TrainingConfig":
        """Build a configuration from parsed JSON, using defaults for missing keys."""
        nested = {
            "lift_pcts": tuple(values.get("lift_pcts", cls.lift_pcts)),
            "class_names": tuple(values.get("class_names", cls.class_names)),
            "boosting": BoostingConfig(**values.get("boosting", {})),
        }
        return cls(**{**values, **nested})
