"""Conditional keyed merge of a source into a target, built from one outer join.

Semantics follow SQL ``MERGE``: clauses are tried in order and the first whose condition is true fires; an
omitted condition is true and a NULL result is not. A target row with no firing clause stays as it is; a
source row with no firing clause is ignored. Several source rows matching one target row is an error.

Conditions and assignments are ``Column`` objects or SQL text over two structs, ``t`` (the target row) and
``s`` (the source row), so ``"s.updated_at >= t.updated_at"`` reads as it would in a ``MERGE`` statement.

Plan shape: each side is packed into a struct next to its match columns, the sides are outer joined on the
match columns (a shuffle join, or a broadcast of the source when adaptive execution measures it small enough
and the join type allows), then one action code per joined row selects the output values. The duplicate
check counts source rows per match key with a window on the source, so the source is hash partitioned on the
match columns once and the join reuses that partitioning. Without insert clauses the join is a left outer
join, which lets a small batch be broadcast so the large target is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.flags import CHANGE_TYPE, DELETE, INSERT, POSTIMAGE, PREIMAGE

Expr = str | Column


def _expr(e: Expr) -> Column:
    return F.expr(e) if isinstance(e, str) else e


@dataclass(frozen=True)
class Delete:
    condition: Expr | None = None


@dataclass(frozen=True)
class Update:
    condition: Expr | None = None
    set: Mapping[str, Expr] | None = field(default=None)


@dataclass(frozen=True)
class Insert:
    condition: Expr | None = None
    values: Mapping[str, Expr] | None = field(default=None)


_SRC_ROWS = "__merge_source_rows"
_ACTION = "__merge_action"
_KEEP = "keep"


@dataclass
class MergePlan:
    """The joined, action-coded frame of one merge. ``result()`` is the merged target and ``changes()`` the
    change rows the merge performed; both derive from the same join."""

    joined: DataFrame
    on: list[str]
    columns: list[str]
    new_values: dict[str, Column]
    old_values: dict[str, Column]
    update_codes: list[str]
    insert_codes: list[str]
    delete_codes: list[str]

    def result(self) -> DataFrame:
        live = [_KEEP, *self.update_codes, *self.insert_codes]
        return self.joined.where(F.col(_ACTION).isin(*live)).select(
            *[self.new_values[c].alias(c) for c in self.columns])

    def changes(self, change_type: str = CHANGE_TYPE) -> DataFrame:
        """Inserted rows as 'insert'; overwritten rows as a pre-image (old values) and a post-image (new
        values), even when equal; removed rows as 'delete' with their old values."""
        def image(values: dict[str, Column], kind: str) -> Column:
            return F.struct(*[values[c].alias(c) for c in self.columns], F.lit(kind).alias(change_type))

        action = F.col(_ACTION)
        rows = (F.when(action.isin(*self.update_codes or ["-"]),
                       F.array(image(self.old_values, PREIMAGE), image(self.new_values, POSTIMAGE)))
                .when(action.isin(*self.insert_codes or ["-"]), F.array(image(self.new_values, INSERT)))
                .when(action.isin(*self.delete_codes or ["-"]), F.array(image(self.old_values, DELETE))))
        return self.joined.select(F.explode(rows).alias("__change")).select("__change.*")


def plan_merge(target: DataFrame, source: DataFrame, on: Sequence[str],
               matched: Sequence[Delete | Update] = (),
               not_matched: Sequence[Insert] = (),
               not_matched_by_source: Sequence[Delete | Update] = (),
               check_duplicates: bool = True,
               evolve_schema: bool = True) -> MergePlan:
    """Build the merge of ``source`` into ``target`` matched on equal ``on`` columns (NULL never matches).

    With ``evolve_schema`` source columns the target lacks are added to it: rows written from the source carry
    their values and untouched rows get NULL. Target-only columns survive updates.
    """
    on = list(on)
    if not on:
        raise ValueError("a merge needs at least one match column")
    tcols, scols = list(target.columns), list(source.columns)
    for k in on:
        if k not in tcols or k not in scols:
            raise ValueError(f"match column {k} must exist on both sides")
    ttypes = {f.name: f.dataType for f in target.schema.fields}
    # Source columns whose names start with "__" are helpers for conditions, never written to the target.
    columns = tcols + ([c for c in scols if c not in tcols and not c.startswith("__")] if evolve_schema else [])

    src = source
    guard_dups = check_duplicates and bool(matched)
    if guard_dups:
        src = src.withColumn(_SRC_ROWS, F.count(F.lit(1)).over(Window.partitionBy(*on)))
    # Match columns travel under private names so that a table column called "t" or "s" never collides
    # with the two row structs.
    key_names = [f"__merge_key{i}" for i in range(len(on))]
    t = target.select(*[F.col(k).alias(n) for k, n in zip(on, key_names)], F.struct(*tcols).alias("t"))
    s = src.select(*[F.col(k).alias(n) for k, n in zip(on, key_names)], F.struct(*scols).alias("s"),
                   *([_SRC_ROWS] if guard_dups else []))
    how = "full_outer" if not_matched else "left_outer"
    joined = t.join(s, key_names, how)
    key_of = dict(zip(on, key_names))

    is_t, is_s = F.col("t").isNotNull(), F.col("s").isNotNull()
    cases: list[tuple[Column, str]] = []
    update_codes, insert_codes, delete_codes = [], [], []
    assignments: dict[str, Mapping[str, Expr] | None] = {}
    for group, present, prefix in ((matched, is_t & is_s, "m"), (not_matched_by_source, is_t & ~is_s, "b"),
                                   (not_matched, ~is_t & is_s, "n")):
        for i, clause in enumerate(group):
            code = f"{prefix}{i}"
            cond = present if clause.condition is None else present & _expr(clause.condition)
            cases.append((cond, code))
            if isinstance(clause, Delete):
                delete_codes.append(code)
            elif isinstance(clause, Update):
                update_codes.append(code)
                assignments[code] = clause.set
            elif isinstance(clause, Insert):
                if prefix != "n":
                    raise ValueError("insert clauses apply only to unmatched source rows")
                insert_codes.append(code)
                assignments[code] = clause.values
            else:
                raise TypeError(f"unknown merge clause {clause!r}")
    action = None
    for cond, code in cases:
        action = F.when(cond, F.lit(code)) if action is None else action.when(cond, F.lit(code))
    fallback = F.when(is_t, F.lit(_KEEP)).otherwise(F.lit("skip"))
    action = fallback if action is None else action.otherwise(fallback)
    joined = joined.withColumn(_ACTION, action)
    if guard_dups:
        dup = is_t & is_s & (F.col(_SRC_ROWS) > 1)
        msg = "merge: several source rows match one target row on " + ", ".join(on)
        joined = joined.where(F.when(dup, F.raise_error(F.lit(msg))).otherwise(F.lit(True)))

    def typed(c: str, e: Column) -> Column:
        return e.cast(ttypes[c]) if c in ttypes else e

    old_values, new_values = {}, {}
    for c in columns:
        old = F.col(key_of[c]) if c in on else (F.col(f"t.{c}") if c in tcols else F.lit(None))
        old_values[c] = typed(c, old)
        value = old
        for code in update_codes + insert_codes:
            spec = assignments.get(code)
            if spec is not None and c in spec:
                e = _expr(spec[c])
            elif c in on:
                e = F.col(key_of[c])
            elif c in scols:
                e = F.col(f"s.{c}")
            elif code in insert_codes:
                e = F.lit(None)
            else:
                e = F.col(f"t.{c}")
            value = F.when(F.col(_ACTION) == F.lit(code), e).otherwise(value)
        new_values[c] = typed(c, value)
    return MergePlan(joined, on, columns, new_values, old_values, update_codes, insert_codes, delete_codes)


def merge(target: DataFrame, source: DataFrame, on: Sequence[str], matched: Sequence[Delete | Update] = (),
          not_matched: Sequence[Insert] = (), not_matched_by_source: Sequence[Delete | Update] = (),
          check_duplicates: bool = True, evolve_schema: bool = True) -> DataFrame:
    """The merged target (see ``plan_merge``)."""
    return plan_merge(target, source, on, matched, not_matched, not_matched_by_source,
                      check_duplicates, evolve_schema).result()


# Presets: the merge shapes the silver layer uses, each a fixed clause list.

def merge_delete(target: DataFrame, source: DataFrame, on: Sequence[str], condition: Expr | None = None) -> DataFrame:
    """Delete matched target rows (where ``condition`` holds); nothing is updated or inserted. Repeated source
    keys are harmless, so no duplicate check is made."""
    keys = [f"__merge_key{i}" for i in range(len(on))]
    t = target.select(*[F.col(k).alias(n) for k, n in zip(on, keys)], F.struct(*target.columns).alias("t"))
    s = source.select(*[F.col(k).alias(f"{n}_s") for k, n in zip(on, keys)], F.struct(*source.columns).alias("s"))
    matches = F.lit(True) if condition is None else F.expr(condition) if isinstance(condition, str) else condition
    for n in keys:
        matches = matches & (F.col(n) == F.col(f"{n}_s"))
    return t.join(s, matches, "left_anti").select("t.*")


def merge_update(target: DataFrame, source: DataFrame, on: Sequence[str], set: Mapping[str, Expr] | None = None,
                 condition: Expr | None = None) -> DataFrame:
    """Refresh matched target rows; never inserts or deletes."""
    return merge(target, source, on, matched=[Update(condition, set)], evolve_schema=False)


def merge_delete_update(target: DataFrame, source: DataFrame, on: Sequence[str], delete_condition: Expr,
                        update_condition: Expr | None = None, set: Mapping[str, Expr] | None = None) -> DataFrame:
    """Delete matched rows where ``delete_condition`` holds, update the other matched rows; never inserts."""
    return merge(target, source, on, matched=[Delete(delete_condition), Update(update_condition, set)],
                 evolve_schema=False)


def merge_upsert(target: DataFrame, source: DataFrame, on: Sequence[str], update_condition: Expr | None = None,
                 insert_condition: Expr | None = None, set: Mapping[str, Expr] | None = None,
                 values: Mapping[str, Expr] | None = None) -> DataFrame:
    """Update matched rows and insert unmatched ones; never deletes."""
    return merge(target, source, on, matched=[Update(update_condition, set)],
                 not_matched=[Insert(insert_condition, values)], evolve_schema=False)


def merge_all_clauses(target: DataFrame, source: DataFrame, on: Sequence[str], delete_condition: Expr,
                      update_condition: Expr | None = None, insert_condition: Expr | None = None) -> DataFrame:
    """Delete, update or insert, each under its own condition, tried in that order."""
    return merge(target, source, on, matched=[Delete(delete_condition), Update(update_condition)],
                 not_matched=[Insert(insert_condition)], evolve_schema=False)


def merge_full_sync(target: DataFrame, source: DataFrame, on: Sequence[str], update_condition: Expr | None = None,
                    insert_condition: Expr | None = None) -> DataFrame:
    """Follow a full source: update matched rows, insert new ones, delete target rows the source lacks.
    There is no matched delete: a matched row whose update condition fails stays as it is."""
    return merge(target, source, on, matched=[Update(update_condition)], not_matched=[Insert(insert_condition)],
                 not_matched_by_source=[Delete()], evolve_schema=False)


MERGE_TYPES = ("update", "delete_update", "update_insert", "delete_update_insert")


def merge_by_type(merge_type: str, target: DataFrame, source: DataFrame, on: Sequence[str],
                  delete_condition: Expr | None = None, update_condition: Expr | None = None,
                  insert_condition: Expr | None = None) -> DataFrame:
    """Dispatch on a merge-type name, as silver stream specifications name them."""
    check_merge_type(merge_type)
    if merge_type == "update":
        return merge_update(target, source, on, condition=update_condition)
    if merge_type == "delete_update":
        return merge_delete_update(target, source, on, delete_condition, update_condition)
    if merge_type == "update_insert":
        return merge_upsert(target, source, on, update_condition, insert_condition)
    return merge_all_clauses(target, source, on, delete_condition, update_condition, insert_condition)


def check_merge_type(merge_type: str) -> str:
    if merge_type not in MERGE_TYPES:
        raise ValueError(f"merge_type must be one of {', '.join(MERGE_TYPES)}; got {merge_type!r}")
    return merge_type
