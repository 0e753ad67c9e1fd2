"""Hash-based random sampling that is deterministic across retries and repartitioning."""

import math

from treelens.functions.sql import array_literal

SEED = 12345
TRAIN_FRACTION = 0.8

# Each rejection sampling attempt succeeds with probability above 0.45, so fewer than 1 in 10^16 samples hit this limit.
_MAX_POISSON_ATTEMPTS = 64
# Error of Stirling's approximation to ln(k!) for k = 1..63. For larger k, the series is accurate to double precision.
_STIRLING_ERRORS = [
    math.lgamma(k + 1) - (k + 0.5) * math.log(k) + k - math.log(math.tau) / 2
    for k in range(1, 64)
]


def _digest(key: str, seed: int) -> str:
    return f"substr(md5(concat('{seed}:', CAST({key} AS STRING))), 1, 8)"


def is_held_out(key: str, train_share: float = TRAIN_FRACTION, seed: int = SEED) -> str:
    """Check whether a key belongs to the test set. Uses MD5 so that other systems can reproduce the split."""
    if not 0 < train_share < 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    max_train_digest = math.ceil(train_share * 2**32) - 1
    return f"({_digest(key, seed)} > '{max_train_digest:08x}')"


def fold(key: str, n_folds: int, seed: int = SEED) -> str:
    """Return the key's zero-based cross-validation fold."""
    return (
        f"CAST(CAST(conv({_digest(key, seed)}, 16, 10) AS BIGINT) % {n_folds} AS INT)"
    )


def uniform(*keys: str) -> str:
    """Return a uniformly distributed value in (0, 1) that depends only on the keys."""
    return f"((shiftrightunsigned(xxhash64({', '.join(keys)}), 12) + 0.5D) / {2**52}D)"


def _stirling_error(k: str) -> str:
    series = f"(1 / 12 - (1 / 360 - 1 / (1260 * {k} * {k})) / ({k} * {k})) / {k}"
    return f"IF({k} > {len(_STIRLING_ERRORS)}, {series}, {array_literal(_STIRLING_ERRORS, 'DOUBLE')}[int({k}) - 1])"


def poisson(mean: str, key: str) -> str:
    """Sample a Poisson count with an integer mean, used as the bootstrap weight of `mean` identical rows.

    The ratio-of-uniforms method is exact and takes constant time for any mean (Stadlober, "The ratio
    of uniforms approach for generating discrete random variates", 1990).
    """
    mean = f"double({mean})"
    u = uniform(key, "attempt", "0")
    v = uniform(key, "attempt", "1")
    half_width = (
        f"(sqrt({2 / math.e!r}D * ({mean} + 0.5D)) + {1.5 - math.sqrt(3 / math.e)!r}D)"
    )
    candidate = f"double(floor({mean} + 0.5D + {half_width} * (2 * {v} - 1) / {u}))"
    # ln(P(k) / P(mode)), rearranged to avoid catastrophic cancellation.
    log_ratio = f"""{_stirling_error(mean)} + (k - {mean}) + CASE
        WHEN k = 0 THEN ln(2 * pi() * {mean}) / 2
        WHEN k > 0 THEN -(k + 0.5D) * log1p((k - {mean}) / {mean}) - {_stirling_error("k")} END"""
    accepted = (
        f"bigint(get(filter(array({candidate}), k -> 2 * ln({u}) <= {log_ratio}), 0))"
    )
    attempts = f"sequence(1, {_MAX_POISSON_ATTEMPTS})"
    return f"IF({mean} = 0, 0L, aggregate({attempts}, bigint(NULL), (found, attempt) -> coalesce(found, {accepted})))"
