"""Keyed updates of a target table from an update set.

Every update is one left outer equi-join of the target with the update set,
followed by one projection that decides, per updated column, between the old and
the new value. Three modes cover the jobs this library runs:

==========  ============  ===========  =======  =======  =========
matched?    old           new          patch    fill     replace
==========  ============  ===========  =======  =======  =========
no          any           (none)       old      old      old
yes         value         value        new      old      new
yes         value         NULL         old      old      NULL
yes         NULL          value        new      new      new
yes         NULL          NULL         NULL     NULL     NULL
==========  ============  ===========  =======  =======  =========

Rules common to all modes:

* Update only: unmatched updates are dropped, every target row survives.
* Keys never change; they come from the target. NULL keys never match.
* Only NULL means "no value": ``0``, ``''`` and ``NaN`` are values.
* New values are cast to the target column's type (see
  :mod:`tablemend.functions.types`); incompatible types are rejected up front.
* Columns keep the target's names and order, whatever their type.
* Several updates for one key multiply the target row. With
  ``on_duplicate="error"`` (the default) that raises instead, before the join runs;
  ``on_duplicate="keep"`` keeps the multiplied rows. Resolve duplicates first with
  :func:`tablemend.operators.latest.latest_per_key` to pick one per key, and pass
  ``on_duplicate="unchecked"`` when keys are unique by construction (no check job).

Keys hot on the update side are split across tasks with
:func:`tablemend.operators.skew.salted_left_join`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.names import fresh_names, qcol, quote, resolve_all
from tablemend.functions.types import store_verdict
from tablemend.operators.skew import DEFAULT_MAX_HOT_KEYS, DEFAULT_SPLIT_ROWS, salt_sides, salted_left_join

MODES = ("patch", "fill", "replace")
ON_DUPLICATE = ("error", "keep", "unchecked")


class DuplicateUpdateKeyError(ValueError):
    """Raised when several update rows share a key that matches a target row."""


@dataclass
class PairedUpdates:
    """The target joined with its matching updates, before the mode is applied.

    ``joined`` holds every target column under its own name, plus for each updated
    column the new value (already cast to the target type) under ``new_names[c]``,
    the carried update columns under ``carry_names[c]`` and a marker column ``hit``
    that is TRUE on matched rows and NULL otherwise.
    """

    joined: DataFrame
    target_columns: list[str]
    keys: list[str]
    columns: list[str]
    new_names: dict[str, str]
    hit: str
    carry_names: dict[str, str] = field(default_factory=dict)

    def old(self, column: str) -> Column:
        return qcol(column)

    def new(self, column: str) -> Column:
        return qcol(self.new_names[column])

    def carried(self, column: str) -> Column:
        return qcol(self.carry_names[column])

    def matched(self) -> Column:
        return qcol(self.hit).isNotNull()

    def value(self, column: str, mode: str) -> Column:
        """The result value of ``column`` under ``mode``."""
        old, new = self.old(column), self.new(column)
        if mode == "patch":
            return F.coalesce(new, old)
        if mode == "fill":
            return F.coalesce(old, new)
        if mode == "replace":
            return F.when(self.matched(), new).otherwise(old)
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")

    def result(self, mode: str) -> DataFrame:
        """One projection: updated columns take the mode's value, all others pass through."""
        updated = set(self.columns)
        out = [
            self.value(c, mode).alias(c) if c in updated else qcol(c)
            for c in self.target_columns
        ]
        return self.joined.select(*out)


def _has_map(kind) -> bool:
    """Maps can't be hashed."""
    return "map<" in kind.simpleString()


def pair_updates(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    update_keys: Sequence[str] | None = None,
    mode: str = "patch",
    on_duplicate: str = "error",
    carry: Sequence[str] = (),
    split_rows: int | None = DEFAULT_SPLIT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> PairedUpdates:
    """Validate an update and join it to the target; see :func:`apply_updates`.

    ``carry`` names update columns (such as an update id) to keep alongside the
    new values, for audit trails. ``update_keys`` names the key columns on the
    update side when they differ from ``keys``.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    if on_duplicate not in ON_DUPLICATE:
        raise ValueError(f"on_duplicate must be one of {ON_DUPLICATE}, got {on_duplicate!r}")
    if not keys:
        raise ValueError("at least one key column is required")
    tkeys = resolve_all(target, keys, "target")
    ukeys = resolve_all(updates, update_keys or keys, "update")
    if len(set(k.lower() for k in tkeys)) != len(tkeys):
        raise ValueError(f"key columns repeat: {list(keys)}")

    if columns is None:
        # patch and fill update what the update set carries; replace rewrites the whole row
        source = target if mode == "replace" else updates
        skip = {k.lower() for k in (tkeys if mode == "replace" else ukeys)}
        skip |= {c.lower() for c in carry}
        columns = [c for c in source.columns if c.lower() not in skip]
    tcols = resolve_all(target, columns, "target")
    ucols = resolve_all(updates, columns, "update")
    key_set = {k.lower() for k in tkeys}
    for c in tcols:
        if c.lower() in key_set:
            raise ValueError(f"key column {c!r} cannot also be updated")
    if not tcols:
        raise ValueError("no columns to update")
    ucarry = resolve_all(updates, carry, "update")

    ttypes = {f.name: f.dataType for f in target.schema.fields}
    utypes = {f.name: f.dataType for f in updates.schema.fields}
    for tk, uk in zip(tkeys, ukeys):
        if store_verdict(utypes[uk], ttypes[tk]) == "reject" and store_verdict(ttypes[tk], utypes[uk]) == "reject":
            raise TypeError(f"key {tk!r}: {utypes[uk].simpleString()} cannot be compared with {ttypes[tk].simpleString()}")
    for tc, uc in zip(tcols, ucols):
        if store_verdict(utypes[uc], ttypes[tc]) == "reject":
            raise TypeError(
                f"column {tc!r}: update type {utypes[uc].simpleString()} cannot be stored as "
                f"{ttypes[tc].simpleString()}"
            )

    taken = list(target.columns)
    k_names = fresh_names(taken, "__upd_k", len(ukeys))
    v_names = fresh_names(taken, "__upd_v", len(ucols))
    c_names = fresh_names(taken, "__upd_c", len(ucarry))
    (hit,) = fresh_names(taken, "__upd_hit", 1)
    (spread,) = fresh_names(taken, "__upd_row", 1)

    key_ok = F.lit(True)
    for uk in ukeys:
        key_ok = key_ok & qcol(uk).isNotNull()
    prepared = updates.filter(key_ok).select(
        *[qcol(uk).alias(kn) for uk, kn in zip(ukeys, k_names)],
        *[qcol(uc).cast(ttypes[tc]).alias(vn) for uc, tc, vn in zip(ucols, tcols, v_names)],
        *[qcol(c).alias(cn) for c, cn in zip(ucarry, c_names)],
        F.lit(True).alias(hit),
        # tells rows apart by all columns given, such as a row id that is not itself stored
        F.xxhash64(*[qcol(c) for c in updates.columns if not _has_map(utypes[c])]).alias(spread),
    )

    if on_duplicate in ("error", "unchecked"):
        if on_duplicate == "error":
            _raise_on_duplicates(target, prepared, tkeys, k_names)
        joined = target.join(prepared, _key_condition(tkeys, k_names), "left")
    else:
        joined = salted_left_join(target, prepared, tkeys, k_names, hit, split_rows, max_hot_keys, spread)

    return PairedUpdates(
        joined=joined,
        target_columns=list(target.columns),
        keys=tkeys,
        columns=tcols,
        new_names=dict(zip(tcols, v_names)),
        hit=hit,
        carry_names=dict(zip(carry, c_names)),
    )


def apply_updates(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    mode: str = "patch",
    on_duplicate: str = "error",
    *,
    update_keys: Sequence[str] | None = None,
    split_rows: int | None = DEFAULT_SPLIT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Update ``target`` from ``updates`` on ``keys``; see the module docstring for the rules.

    ``columns=None`` means every non-key column of the update set for ``patch``
    and ``fill``, and every non-key column of the target for ``replace``. The
    result has the target's schema (names, order and types). Nothing is written.
    """
    paired = pair_updates(
        target,
        updates,
        keys,
        columns,
        update_keys=update_keys,
        mode=mode,
        on_duplicate=on_duplicate,
        split_rows=split_rows,
        max_hot_keys=max_hot_keys,
    )
    return paired.result(mode)


def patch_sql(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    mode: str = "patch",
    *,
    split_rows: int | None = DEFAULT_SPLIT_ROWS,
) -> DataFrame:
    """The same update written as one SQL statement over the two DataFrames.

    Spark substitutes the DataFrames for ``{target}`` and ``{updates}``, so no view
    names are needed. Every identifier is quoted. Duplicate update keys multiply
    rows here, as they do in plain SQL. Where keys are hot in the update set, both
    sides carry a salt and the statement also joins on that. More columns of
    ``updates``, such as a row id, help to spread equal rows.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    spark = target.sparkSession
    tkeys = resolve_all(target, keys, "target")
    tcols = resolve_all(target, columns, "target")
    ukeys = resolve_all(updates, keys, "update")
    ucols = resolve_all(updates, columns, "update")
    ttypes = {f.name: f.dataType for f in target.schema.fields}
    utypes = {f.name: f.dataType for f in updates.schema.fields}
    for tc, uc in zip(tcols, ucols):
        if store_verdict(utypes[uc], ttypes[tc]) == "reject":
            raise TypeError(f"column {tc!r}: {utypes[uc].simpleString()} cannot be stored as {ttypes[tc].simpleString()}")

    k_names = fresh_names(target.columns, "__upd_k", len(ukeys))
    v_names = fresh_names(target.columns, "__upd_v", len(ucols))
    (hit,) = fresh_names(target.columns, "__upd_hit", 1)
    (spread,) = fresh_names(target.columns, "__upd_row", 1)
    prepared = updates.select(
        *[qcol(uk).alias(kn) for uk, kn in zip(ukeys, k_names)],
        *[qcol(uc).cast(ttypes[tc]).alias(vn) for uc, tc, vn in zip(ucols, tcols, v_names)],
        F.lit(True).alias(hit),
        F.xxhash64(*[qcol(c) for c in updates.columns if not _has_map(utypes[c])]).alias(spread),
    )
    new_of = dict(zip(tcols, v_names))
    select = []
    for c in target.columns:
        t = f"t.{quote(c)}"
        if c not in new_of:
            select.append(t)
            continue
        u = f"u.{quote(new_of[c])}"
        if mode == "patch":
            expr = f"CASE WHEN {u} IS NOT NULL THEN {u} ELSE {t} END"
        elif mode == "fill":
            expr = f"CASE WHEN {t} IS NULL THEN {u} ELSE {t} END"
        else:
            expr = f"CASE WHEN u.{quote(hit)} IS NOT NULL THEN {u} ELSE {t} END"
        select.append(f"{expr} AS {quote(c)}")
    on = " AND ".join(f"t.{quote(tk)} = u.{quote(kn)}" for tk, kn in zip(tkeys, k_names))
    where = ""
    sides = salt_sides(target, prepared, tkeys, k_names, split_rows, spread_by=spread)
    if sides is not None:
        target, prepared = sides.left, sides.right
        on += f" AND t.{quote(sides.left_salt)} = u.{quote(sides.right_salt)}"
        where = f" WHERE t.{quote(sides.n_salts)} IS NULL OR u.{quote(hit)} IS NOT NULL"
    text = (
        "SELECT " + ", ".join(select) + " FROM {target} AS t LEFT OUTER JOIN {updates} AS u ON " + on + where
    )
    return spark.sql(text, target=target, updates=prepared)


def _key_condition(left_keys: Sequence[str], right_keys: Sequence[str]) -> Column:
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        term = qcol(lk) == qcol(rk)
        cond = term if cond is None else cond & term
    return cond


def _raise_on_duplicates(target: DataFrame, prepared: DataFrame, tkeys: list[str], k_names: list[str]) -> None:
    """Raise if a key repeated in the update set matches a target row.

    One aggregation over the update keys (combined map-side, so a hot key costs
    nothing extra) and a semi join with the target keys; at most one row returns.
    """
    repeated = (
        prepared.groupBy(*[qcol(k) for k in k_names])
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > 1)
    )
    hit = repeated.join(target.select(*[qcol(k) for k in tkeys]), _key_condition(k_names, tkeys), "left_semi")
    sample = hit.limit(1).collect()
    if sample:
        row = sample[0]
        key = tuple(row[k] for k in k_names)
        raise DuplicateUpdateKeyError(
            f"update key {key} occurs {row['__n']} times and matches a target row; "
            "resolve duplicates first or pass on_duplicate='keep'"
        )
