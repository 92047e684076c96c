"""Hash-based random draws. With no RNG state, results are deterministic across retries, reruns and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    cos,
    lit,
    log,
    md5,
    pi,
    sqrt,
    substring,
)

SEED = 42


def key_digest(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return the hex MD5 of ``<salt>:<seed>:<key>...``. Different salts give independent draws."""
    return md5(concat_ws(":", lit(f"{salt}:{seed}"), *keys))


def key_hash32(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a 32-bit hash from the first eight hex digits of the key's digest."""
    return conv(substring(key_digest(salt, *keys, seed=seed), 1, 8), 16, 10).cast(
        "long"
    )


def key_uniform(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a deterministic uniform draw from [0, 1)."""
    return key_hash32(salt, *keys, seed=seed) / 2.0**32


def key_normal(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a deterministic standard normal draw using the Box-Muller transform."""
    radius = sqrt(-2 * log(1 - key_uniform(f"{salt}-radius", *keys, seed=seed)))
    return radius * cos(2 * pi() * key_uniform(f"{salt}-angle", *keys, seed=seed))
