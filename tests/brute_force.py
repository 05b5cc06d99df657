"""Brute-force reference implementations used to verify the library's results."""

import string
import unicodedata
from datetime import timedelta

import numpy as np
import pandas as pd

from firstuse.config import LABEL
from tests.builders import read_source_table


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((margins > 0).mean() + (margins == 0).mean() / 2)


def isotonic(labels, scores, eval_scores) -> np.ndarray:
    """Evaluate an isotonic fit derived from the greatest convex minorant of cumulative positives."""
    points = (
        pd.Series(np.asarray(labels)).groupby(np.asarray(scores)).agg(["sum", "count"])
    )
    positives = points["sum"].to_numpy()
    counts = points["count"].to_numpy()
    fitted = []
    while len(fitted) < len(points):
        slopes = positives[len(fitted) :].cumsum() / counts[len(fitted) :].cumsum()
        fitted += [slopes.min()] * (slopes.argmin() + 1)
    return np.interp(eval_scores, points.index, fitted)


def is_near_quantile(values, value: float, quantile: float) -> bool:
    """Return whether ``value`` occurs at the quantile, allowing a rank error of 0.1% plus one row."""
    values = np.asarray(values)
    ranks = np.flatnonzero(np.sort(values) == value) + 1
    return bool(
        (np.abs(ranks - quantile * len(values)) <= 0.001 * len(values) + 1).any()
    )


def clean_state(name: str | None) -> str | None:
    if name is None:
        return None
    valid_chars = [
        c
        for c in unicodedata.normalize("NFKD", name)
        if c in string.ascii_letters + " "
    ]
    return " ".join("".join(valid_chars).upper().split())


def state_codes(names, data_dir: str) -> list[str]:
    lookup = read_source_table(data_dir, "state_spellings").set_index(
        ["kind", "spelling"]
    )
    lookup = lookup["state_code"].to_dict()
    return [
        lookup.get(("code", (name or "").upper()))
        or lookup.get(("name", clean_state(name)), "OT")
        for name in names
    ]


def load_labelled_users(data_dir: str) -> pd.DataFrame:
    """Load the labelled users and add the ``y`` and ``held_out`` columns."""
    users = read_source_table(data_dir, "labelled_signups").query(f"{LABEL} in (0, 1)")
    cutoff_date = users.signup_date.max() - timedelta(days=14)
    return users.assign(
        y=users[LABEL].astype(int), held_out=users.signup_date >= cutoff_date
    )


def channel_rates(
    train_df: pd.DataFrame, eval_df: pd.DataFrame, label: str = "y"
) -> pd.Series:
    """Return a baseline score per user: their channel's positive rate in the training set."""
    rates = train_df.groupby(train_df.channel_detail.fillna("None"))[label].mean()
    return (
        eval_df.channel_detail.fillna("None").map(rates).fillna(train_df[label].mean())
    )
