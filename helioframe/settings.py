"""Run settings. Each class validates its values on construction, before any data is read."""

from dataclasses import dataclass

UTC_OFFSET_HOURS = 10
SEASON_ROWS = 24
BATCH_SIZE = 64
RATIO_TOLERANCE = 1e-6
SPLIT_MODES = ("train_val", "cv")
SCALING_MODES = ("standard", "minmax")


def require_positive(**values: float) -> None:
    """Raise `ValueError` naming the first of `values` that is not positive."""
    for name, value in values.items():
        if value is None or not value > 0:
            raise ValueError(f"{name} must be positive, got {value!r}")


def require_scaling_mode(mode: str | None) -> None:
    """Raise `ValueError` unless `mode` is a supported scaling mode or None (no scaling)."""
    if mode is not None and mode not in SCALING_MODES:
        raise ValueError(
            f"scaling mode must be one of {SCALING_MODES} or None, got {mode!r}"
        )


@dataclass(frozen=True)
class SplitSettings:
    """Settings for splitting each site's hourly rows chronologically.

    `train_val` creates a single holdout split from the two ratios. `cv` creates `n_splits` expanding-window
    folds with `val_size` validation rows each, by default an equal share of the site's rows.
    """

    mode: str = "train_val"
    train_ratio: float = 0.8
    val_ratio: float = 0.2
    n_splits: int = 4
    val_size: int | None = None

    def __post_init__(self) -> None:
        if self.mode not in SPLIT_MODES:
            raise ValueError(
                f"split mode must be one of {SPLIT_MODES}, got {self.mode!r}"
            )
        if self.mode == "train_val":
            require_positive(train_ratio=self.train_ratio, val_ratio=self.val_ratio)
            if abs(self.train_ratio + self.val_ratio - 1) > RATIO_TOLERANCE:
                raise ValueError(
                    f"ratios must sum to 1, got {self.train_ratio} and {self.val_ratio}"
                )
        elif self.n_splits < 2:
            raise ValueError(
                f"cross-validation needs at least 2 folds, got {self.n_splits}"
            )
        elif self.val_size is not None:
            require_positive(val_size=self.val_size)

    @property
    def n_folds(self) -> int:
        return self.n_splits if self.mode == "cv" else 1


@dataclass(frozen=True)
class WindowSettings:
    """Sliding window settings: each sample has `history` input rows followed by `horizon` rows to forecast.

    Windows start at a split's first row and every `stride` rows after it; those with a start offset
    below `min_start` are skipped.
    """

    history: int = 72
    horizon: int = 24
    stride: int = 1
    min_start: int = 0

    def __post_init__(self) -> None:
        require_positive(history=self.history, horizon=self.horizon, stride=self.stride)
        if self.min_start < 0:
            raise ValueError(f"min_start must not be negative, got {self.min_start}")

    @property
    def length(self) -> int:
        return self.history + self.horizon

    @property
    def first_start(self) -> int:
        """Row offset of the first window within a split."""
        return -(-self.min_start // self.stride) * self.stride


@dataclass(frozen=True)
class TrainingSettings:
    """Optimiser settings. If `keep_best` is false, the last epoch is kept regardless of its validation loss.

    `season` is the lag, in rows, of the seasonal naive forecast used as the baseline for scaled errors.
    """

    epochs: int = 10
    learning_rate: float = 1e-3
    batch_size: int = BATCH_SIZE
    keep_best: bool = True
    seed: int = 0
    season: int = SEASON_ROWS

    def __post_init__(self) -> None:
        require_positive(
            epochs=self.epochs,
            learning_rate=self.learning_rate,
            batch_size=self.batch_size,
        )
        require_positive(season=self.season)


HOLDOUT = SplitSettings()
CROSS_VALIDATION = SplitSettings(mode="cv")
HOURLY_WINDOWS = WindowSettings()
DAILY_WINDOWS = WindowSettings(stride=24)
DEFAULT_TRAINING = TrainingSettings()
