"""Deterministic train/test split of titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Flag a fifth of the titles as held out, by key so that the split is stable across runs."""
    return F.expr("right(tconst, 1) IN ('0', '5')")


def split(is_labelled: Column, unlabelled_split: str) -> Column:
    """Return `train` or `test` for labelled titles, and `unlabelled_split` for the rest."""
    return (
        F.when(~is_labelled, unlabelled_split)
        .when(is_held_out(), "test")
        .otherwise("train")
    )
