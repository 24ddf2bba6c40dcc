"""Deterministic splits based on a seeded hash of the key, stable across retries, repartitioning and new data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default seed and split fractions. The validation fraction applies to the data left after the test split.
SEED = 42
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.2

MANTISSA_BITS = 53


def hash_to_uniform(*key_columns: Column | str, seed: int = SEED) -> Column:
    """Hash the seed and key to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_columns), 64 - MANTISSA_BITS
    ) / float(2**MANTISSA_BITS)


def is_held_out(
    *key_columns: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Check whether the key belongs to the test set."""
    return hash_to_uniform(*key_columns, seed=seed) < test_share


def assign_subset(
    *key_columns: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign the key to ``test``, ``validation`` or ``train``. Validation is a fraction of the non-test data."""
    uniform = hash_to_uniform(*key_columns, seed=seed)
    validation_end = test_share + (1 - test_share) * VALIDATION_FRACTION
    return (
        F.when(uniform < test_share, "test")
        .when(uniform < validation_end, "validation")
        .otherwise("train")
    )


def assign_fold(*key_columns: str, folds: int, seed: int = SEED) -> Column:
    """Assign the key to a zero-based cross-validation fold."""
    return F.floor(hash_to_uniform(*key_columns, seed=seed) * folds).cast("int")
