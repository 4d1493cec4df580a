"""Required fields of JSON text: tell a missing field from an explicit null.

``get_json_object`` returns null both for ``{"a": null}`` and for ``{}``; a
field counts as present when its name is among the keys of its parent
object, so an explicit null is present and an absent key is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parent_keys(text: Column, parent: str) -> Column:
    obj = text if not parent else F.get_json_object(text, f"$.{parent}")
    return F.json_object_keys(obj)


def missing_paths(text: Column, paths: Sequence[str]) -> Column:
    """Sorted array of the dotted ``paths`` absent from the JSON object ``text``."""
    checks = []
    for path in paths:
        parent, _, name = path.rpartition(".")
        keys = _parent_keys(text, parent)
        present = F.coalesce(F.array_contains(keys, name), F.lit(False))
        checks.append(F.when(~present, F.lit(path)))
    return F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))


def require_paths(df: DataFrame, text_col: str, paths: Sequence[str],
                  fail_on_missing: bool) -> DataFrame:
    """Strict mode raises on the first message missing a required path;
    lenient mode adds ``missing_fields`` and leaves the fields null."""
    missing = missing_paths(F.col(text_col), paths)
    if fail_on_missing:
        # The check is a filter condition, so it is evaluated for every row.
        check = F.when(F.size(missing) > 0, F.raise_error(
            F.concat(F.lit("missing required field: "), F.array_join(missing, ","))
        )).otherwise(F.lit(True))
        return df.where(check)
    return df.withColumn("missing_fields", missing)
