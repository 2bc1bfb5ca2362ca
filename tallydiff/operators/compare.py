"""Inner joins for comparing a current and a base snapshot.

Join keys match exactly: ``001`` is not ``1``, empty strings match each other and nulls never match.
A key with m current and n base rows produces m * n rows, and unmatched rows are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.columns import named, require_distinct_names
from tallydiff.functions.metrics import BASE_PREFIX, KEY
from tallydiff.plans.joins import HotKeys, skew_join


def compare_snapshots(
    current: DataFrame,
    base: DataFrame,
    key: str | Sequence[str] = KEY,
    prefix: str = BASE_PREFIX,
    hot_base: HotKeys | None = None,
) -> DataFrame:
    """Join the snapshots, adding ``prefix`` to every base column, including the key.

    Base columns come after the current ones, in the same order. Raises ``ValueError`` if a prefixed
    name collides with another column. Pass ``hot_base`` to avoid recomputing the base's hot keys.
    """
    return _join_with_prefix(
        current, base, _normalize_keys(key), prefix, repeat_keys=True, hot_base=hot_base
    )


def flat_join(
    current: DataFrame,
    base: DataFrame,
    keys: str | Sequence[str],
    prefix: str = BASE_PREFIX,
) -> DataFrame:
    """Join like :func:`compare_snapshots`, but include each key column only once."""
    return _join_with_prefix(
        current, base, _normalize_keys(keys), prefix, repeat_keys=False
    )


def join_as_structs(
    current: DataFrame, base: DataFrame, key: str | Sequence[str] = KEY
) -> DataFrame:
    """Return matching rows as ``current`` and ``base`` structs, avoiding column name collisions."""
    join_keys = {f"_key{i}": named(name) for i, name in enumerate(_normalize_keys(key))}

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.struct("*").alias(name), *(c.alias(k) for k, c in join_keys.items())
        )

    return skew_join(
        pack_as_struct(current, "current"),
        pack_as_struct(base, "base"),
        list(join_keys),
    ).drop(*join_keys)


def find_field_differences(
    compared: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    prefix: str = BASE_PREFIX,
) -> DataFrame:
    """Return one row per compared row and column whose values differ, using null-safe equality."""
    fields = [
        F.struct(
            F.lit(name).alias("column_name"),
            named(name).alias("curr_value"),
            named(prefix + name).alias("base_value"),
        )
        for name in columns
    ]
    unpivoted = compared.select(*map(named, keep), F.inline(F.array(*fields)))
    return unpivoted.where(~F.col("curr_value").eqNullSafe(F.col("base_value")))


def with_spot_check(df: DataFrame, seed: int) -> DataFrame:
    """Add ``probe``: one uniformly sampled field of the row, formatted as ``position: value``.

    Sampling hashes the seed and the row, so it is deterministic across retries and repartitioning.
    """
    require_distinct_names([*df.columns, "probe"])
    values = [named(name).cast("string") for name in df.columns]
    position = F.pmod(F.xxhash64(F.lit(seed), *values), len(values)).cast("int")
    value = F.coalesce(F.elt(position + 1, *values), F.lit("null"))
    return df.withColumn("probe", F.concat(position, F.lit(": "), value))


def _join_with_prefix(
    current: DataFrame,
    base: DataFrame,
    keys: list[str],
    prefix: str,
    repeat_keys: bool,
    hot_base: HotKeys | None = None,
) -> DataFrame:
    base_cols = [name for name in current.columns if name in base.columns]
    base_cols += [name for name in base.columns if name not in base_cols]
    base_aliases = {
        prefix + name: name for name in base_cols if repeat_keys or name not in keys
    }
    require_distinct_names([*current.columns, *base_aliases])
    prefixed = base.select(
        *map(named, keys),
        *(named(name).alias(alias) for alias, name in base_aliases.items()),
    )
    joined = skew_join(current, prefixed, keys, hot_right=hot_base)
    return joined.select(*map(named, [*current.columns, *base_aliases]))


def _normalize_keys(key: str | Sequence[str]) -> list[str]:
    keys = [key] if isinstance(key, str) else list(key)
    if not keys:
        raise ValueError("Name at least one key column")
    return keys
