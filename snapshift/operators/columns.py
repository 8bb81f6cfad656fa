"""Per-row operators: renames, stashes, defaults, recoding and derived columns.

All of them are single projections: no shuffle, and Catalyst keeps them inside
one whole-stage-codegen span together with the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshift.functions import null_as_false, pick_translation
from snapshift.operators.issues import issue_rows

LEGACY_PREFIX = "_legacy_"


def _lit(value: Any) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def rename_columns(t: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, keeping values; renames of absent columns are ignored."""
    present = {old: new for old, new in mapping.items() if old in t.columns}
    return t.withColumnsRenamed(present) if present else t


def stash_columns(t: DataFrame, cols: Mapping[str, bool], prefix: str = LEGACY_PREFIX) -> DataFrame:
    """Keep old values under ``prefix + name`` before a new schema reuses the column.

    ``cols`` maps a column to ``keep_original``: True copies the value, False
    moves it (the column becomes NULL).  An existing legacy column keeps its
    first value, so stashing twice changes nothing.
    """
    out = t
    for name, keep_original in cols.items():
        if name not in t.columns:
            continue
        legacy = prefix + name
        if legacy not in out.columns:
            out = out.withColumn(legacy, F.col(name))
        if not keep_original:
            out = out.withColumn(name, F.lit(None).cast(t.schema[name].dataType))
    return out


def restore_columns(t: DataFrame, cols: Iterable[str], prefix: str = LEGACY_PREFIX) -> DataFrame:
    """Fill only NULL targets from their legacy column."""
    return t.withColumns({c: F.coalesce(F.col(c), F.col(prefix + c)) for c in cols if prefix + c in t.columns})


def add_columns(t: DataFrame, specs: Mapping[str, tuple[T.DataType | str, Any]]) -> DataFrame:
    """Add absent columns with a typed default; existing columns are untouched."""
    new = {n: _lit(default).cast(dtype) for n, (dtype, default) in specs.items() if n not in t.columns}
    return t.withColumns(new) if new else t


def fill_defaults(t: DataFrame, fallbacks: Mapping[str, list[Any]]) -> DataFrame:
    """Each column becomes the first non-NULL of itself, other columns and constants.

    A fallback given as a ``str`` names a column; use ``F.lit`` for text constants.
    """
    def term(v: Any) -> Column:
        return F.col(v) if isinstance(v, str) else _lit(v)

    return t.withColumns(
        {c: F.coalesce(F.col(c), *[term(v) for v in chain]).cast(t.schema[c].dataType) for c, chain in fallbacks.items()}
    )


def _is_unset(c: Column, mode: str, unset_values: Iterable[Any]) -> Column:
    if mode == "overwrite":
        return F.lit(True)
    if mode == "if_null":
        return c.isNull()
    if mode == "if_unset":
        vals = list(unset_values)
        return c.isNull() | (c.isin(vals) if vals else F.lit(False))
    raise ValueError(f"unknown mode {mode!r}")


def copy_column(
    t: DataFrame, src: str, targets: Iterable[str], mode: str = "overwrite", unset_values: Iterable[Any] = (0,)
) -> DataFrame:
    """Fan one column out to several.  Absent targets are created from ``src``.

    ``mode``: ``overwrite``, ``if_null`` or ``if_unset`` (NULL or a sentinel
    from ``unset_values`` counts as empty).
    """
    out = {}
    for tgt in targets:
        if tgt not in t.columns:
            out[tgt] = F.col(src)
        else:
            out[tgt] = F.when(_is_unset(F.col(tgt), mode, unset_values), F.col(src)).otherwise(F.col(tgt))
    return t.withColumns(out)


def map_values(
    t: DataFrame,
    col: str,
    mapping: Mapping[Any, Any],
    default: Any = None,
    where: Column | None = None,
    dst: str | None = None,
) -> DataFrame:
    """Recode values; many-to-one is allowed.

    Unmapped values stay unless ``default`` is given, which also catches NULL.
    Matching is exact.  A mapping of a few hundred entries is a literal map
    lookup inside the projection; larger ones belong in a joined table.
    """
    c = F.col(col)
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    hit = F.when(c.isNotNull(), F.try_element_at(lookup, c))
    new = F.coalesce(hit, c if default is None else F.lit(default))
    if where is not None:
        new = F.when(where, new).otherwise(c)
    return t.withColumn(dst or col, new)


def rewrite_prefix(t: DataFrame, col: str, old: str, new: str, dst: str | None = None) -> DataFrame:
    """Swap a literal prefix; ``_`` and ``%`` are ordinary characters and case matters."""
    c = F.col(col)
    swapped = F.concat(F.lit(new), F.substring(c, len(old) + 1, 1 << 30))
    return t.withColumn(dst or col, F.when(c.startswith(old), swapped).otherwise(c))


def recode_flag(t: DataFrame, src: str, dst: str, if_true: Any, otherwise: Any) -> DataFrame:
    """Boolean to a code, or inversion; NULL takes the false branch."""
    return t.withColumn(dst, F.when(null_as_false(src), _lit(if_true)).otherwise(_lit(otherwise)))


def enum_to_flags(
    t: DataFrame, col: str, flags: Mapping[str, Iterable[Any]], start: bool | None = False
) -> DataFrame:
    """One code becomes several flags; one value may set more than one.

    Rows that do not match keep their flag (or ``start`` for a new column).
    """
    out = {}
    for flag, values in flags.items():
        keep = F.col(flag) if flag in t.columns else F.lit(start)
        out[flag] = F.when(F.col(col).isin(list(values)), F.lit(True)).otherwise(keep)
    return t.withColumns(out)


def merge_flags(t: DataFrame, cols: list[str], dst: str, key: str = "id", table: str = "") -> tuple[DataFrame, DataFrame]:
    """``dst`` is true when any flag is true (NULL is false).

    Returns the rows with ``dst`` and ``differed``, and an issue per row whose
    flags disagreed before the merge.
    """
    flags = [null_as_false(c) for c in cols]
    any_true = flags[0]
    all_true = flags[0]
    for f in flags[1:]:
        any_true = any_true | f
        all_true = all_true & f
    out = t.withColumns({dst: any_true, "differed": any_true & ~all_true})
    issues = issue_rows(out.filter("differed"), "merge_flags", table, key, "flags differed", F.lit(",".join(cols)))
    return out, issues


def split_by_discriminator(
    t: DataFrame,
    value: str,
    by: str,
    routes: Mapping[str, str],
    defaults: Mapping[str, Any] | None = None,
    allowed: Mapping[str, Iterable[Any]] | None = None,
) -> DataFrame:
    """Send ``value`` to the column named by its category in ``by``.

    Other route columns get their default or NULL.  A route may restrict the
    values it accepts.  A category with no route sets nothing.
    """
    defaults = defaults or {}
    allowed = allowed or {}
    out = {}
    vtype = t.schema[value].dataType
    for category, column in routes.items():
        hit = F.col(by) == F.lit(category)
        if category in allowed:
            hit = hit & F.col(value).isin(list(allowed[category]))
        out[column] = F.when(hit, F.col(value)).otherwise(_lit(defaults.get(column)).cast(vtype))
    return t.withColumns(out)


def rescale(
    t: DataFrame,
    src: str,
    dst: str,
    divisor: Any,
    where: Column | None = None,
    mode: str = "overwrite",
    dtype: T.DataType | str | None = None,
    unset_values: Iterable[Any] = (0,),
) -> DataFrame:
    """``dst`` becomes ``src / divisor`` where ``where`` holds and ``dst`` is writable.

    Decimal inputs divide exactly; cast to ``dtype`` at the end.  Always read
    ``src`` from the old snapshot, so a rerun does not divide again.
    """
    cond = where if where is not None else F.lit(True)
    current = F.col(dst) if dst in t.columns else F.lit(None)
    if dst in t.columns:
        cond = cond & _is_unset(current, mode, unset_values)
    scaled = F.col(src) / _lit(divisor)
    if dtype is not None:
        scaled = scaled.cast(dtype)
        current = current.cast(dtype)
    return t.withColumn(dst, F.when(cond, scaled).otherwise(current))


def fill_period(
    t: DataFrame,
    start: str,
    end: str,
    anchor: str,
    months: int = 12,
    fallback_start: Any = None,
    fallback_end: Any = None,
) -> DataFrame:
    """A missing start is the anchor's date; a missing end is the anchor's date
    (not the start) plus ``months``, clamped to the month's last day.  The
    constants apply when the anchor is NULL too.
    """
    anchor_date = F.to_date(F.col(anchor))
    return t.withColumns(
        {
            start: F.coalesce(F.col(start), anchor_date, _lit(fallback_start).cast("date")),
            end: F.coalesce(F.col(end), F.add_months(anchor_date, months), _lit(fallback_end).cast("date")),
        }
    )


def update_where(t: DataFrame, predicate: Column, assignments: Mapping[str, Any]) -> DataFrame:
    """Conditional assignment; a NULL predicate changes nothing."""
    return t.withColumns(
        {c: F.when(predicate, _lit(v)).otherwise(F.col(c) if c in t.columns else F.lit(None)) for c, v in assignments.items()}
    )


def assign_tokens(t: DataFrame, col: str, key: str, secret: str, length: int = 32) -> DataFrame:
    """Rows without a token get ``length`` lowercase hex characters.

    The token is a SHA-256 of the secret and the row key, so reruns with the
    same secret agree and task retries cannot change it.  Existing tokens stay.
    """
    token = F.substring(F.sha2(F.concat_ws("\x1f", F.lit(secret), F.col(key).cast("string")), 256), 1, length)
    return t.withColumn(col, F.when(F.col(col).isNull(), token).otherwise(F.col(col)))


def pick_name(t: DataFrame, col: str, lang: str = "en_US", default: str | None = None, dst: str | None = None) -> DataFrame:
    """Translated name map to one text: preferred language, else first key, else default."""
    return t.withColumn(dst or col, pick_translation(col, lang, default))


__all__ = [
    "add_columns",
    "assign_tokens",
    "copy_column",
    "enum_to_flags",
    "fill_defaults",
    "fill_period",
    "map_values",
    "merge_flags",
    "pick_name",
    "recode_flag",
    "rename_columns",
    "rescale",
    "restore_columns",
    "rewrite_prefix",
    "split_by_discriminator",
    "stash_columns",
    "update_where",
]
