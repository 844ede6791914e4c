"""Deterministic split into training and holdout sets."""

HOLDOUT_MODULUS = 5


def is_held_out(id_column: str) -> str:
    """Check whether an id is in the holdout set.

    Whole sweeps or requests are held out, so that neighbouring gates and duplicates can't leak into training.
    """
    return f"({id_column} % {HOLDOUT_MODULUS} = 0)"
