"""Deterministic train/test split for labelled rows."""

from mastermill.functions.sql import first_matching_label
from mastermill.functions.values import hash_to_unit_interval

TEST_FRACTION = 0.2


def assign_split(label: str, key: str) -> str:
    """Return SQL that assigns each row to ``train`` or ``test`` based only on a hash of ``key``.

    Rows with a null ``label`` are assigned to ``unlabelled`` instead.
    """
    is_held_out = f"{hash_to_unit_interval(key)} < {TEST_FRACTION}"
    return first_matching_label(
        {"unlabelled": f"{label} IS NULL", "test": is_held_out}, otherwise="train"
    )
