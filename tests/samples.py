"""Unoptimized reference implementation of training sample generation, used to verify the models."""

from dataclasses import dataclass

import numpy as np

from tests.comparison import run_sql

HISTORY, HORIZON = 72, 24


@dataclass
class Fold:
    """Unscaled training and validation PV output for one site and fold."""

    site_id: int
    fold: int
    train: np.ndarray
    val: np.ndarray

    @property
    def span(self) -> float:
        return np.nanstd(self.train) + 1e-8

    @property
    def naive_errors(self) -> np.ndarray:
        errors = np.abs(self.train[24:] - self.train[:-24])
        return errors[~np.isnan(errors)]

    def samples(self, split: str) -> np.ndarray:
        """Return all sliding windows of 96 standardized values that contain no nulls."""
        scaled = (getattr(self, split) - np.nanmean(self.train)) / self.span
        windows = [
            scaled[start : start + HISTORY + HORIZON]
            for start in range(len(scaled) - HISTORY - HORIZON + 1)
        ]
        return np.array(
            [window for window in windows if not np.isnan(window).any()]
        ).reshape(-1, HISTORY + HORIZON)

    @property
    def has_both_kinds_of_sample(self) -> bool:
        return len(self.samples("train")) > 0 and len(self.samples("val")) > 0


def load_non_constant_folds(tables_dir: str, split_sql: str) -> list[Fold]:
    """Load the folds defined by `split_sql`, keeping those whose training output is not constant."""
    table = run_sql(
        tables_dir,
        f"SELECT site_id, fold, split, kwp::DOUBLE AS kwp FROM ({split_sql}) ORDER BY pos",
    )
    folds = [
        Fold(
            site_id,
            fold,
            *(group.kwp[group.split == split].to_numpy() for split in ("train", "val")),
        )
        for (site_id, fold), group in table.to_pandas().groupby(["site_id", "fold"])
    ]
    return [fold for fold in folds if len(set(fold.train[~np.isnan(fold.train)])) > 1]


def inputs_and_targets(
    samples: np.ndarray, history: int = HISTORY
) -> tuple[np.ndarray, np.ndarray]:
    """Split samples into inputs (the last `history` lags plus an intercept column) and forecast horizon targets."""
    return (
        np.c_[samples[:, HISTORY - history : HISTORY], np.ones(len(samples))],
        samples[:, HISTORY:],
    )
