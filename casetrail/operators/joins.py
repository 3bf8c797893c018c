"""Join operators: existence checks and natural-key lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_with_parent(child: DataFrame, parent: DataFrame, on: dict[str, str]) -> DataFrame:
    """Child rows whose link is found in the parent (an existence check, not a fan-out).

    ``on`` maps child columns to parent columns; only those parent columns are read.
    A semi join ignores repeated parent keys, so they need no de-duplication.
    """
    p = parent.select(*[F.col(pc).alias(cc) for cc, pc in on.items()])
    return child.join(p, list(on), "left_semi")


def orphans_of(child: DataFrame, parent: DataFrame, on: dict[str, str]) -> DataFrame:
    """Child rows whose link is not found in the parent."""
    p = parent.select(*[F.col(pc).alias(cc) for cc, pc in on.items()])
    return child.join(p, list(on), "left_anti")


def lookup_key(
    fact: DataFrame, dim: DataFrame, pairs: dict[str, str], key: str, as_name: str | None = None
) -> DataFrame:
    """Attach ``dim.key`` to ``fact`` by equality of natural-key columns.

    ``pairs`` maps fact columns to dimension columns.  A NULL in any natural-key
    column gives a NULL key (plain equality, not null-safe).  Dimensions are unique
    on their natural key, so the fact keeps its row count.  No hint is given: the
    dimension is a stored table of known size, so the planner broadcasts it when it
    is under the broadcast threshold and shuffle-joins it otherwise (victims and
    coordinates grow with the fact).
    """
    as_name = as_name or key
    d = dim.select(F.col(key).alias(as_name), *[F.col(dc).alias(f"_lk_{fc}") for fc, dc in pairs.items()])
    cond = [fact[fc] == d[f"_lk_{fc}"] for fc in pairs]
    return fact.join(d, cond, "left").drop(*[f"_lk_{fc}" for fc in pairs])


def lookup_any(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner lookup that tolerates a table loaded more than once: each side keeps
    one row per key before the join, so repeated loads never fan the result out."""
    return fact.dropDuplicates([key]).join(dim.dropDuplicates([key]), key, "inner")
