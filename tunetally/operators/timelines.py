"""Resolve time-ordered edits with sequential semantics, using distributed fixed-point iteration.

Each edit has a *view*: the state of the rows at its own key and at the other key it references.
Each pass derives the edits' effects from these views, orders them on a per-key timeline, and
recomputes the views from the timelines. An edit depends only on earlier edits, so the converged
views match those of a sequential run. A pass resolves one step of a chain of dependent edits.
Between passes, pointer doubling propagates views along rekey chains in O(log n) steps.

Most edits become *settled* (final) well before convergence, because no earlier event on their
timelines is uncertain. They are pruned from the loop and only their effects are retained, which
keeps later passes small. Updates do not affect other edits, so they are resolved after the loop.

A row is identified by its *origin*, the key it was originally stored or inserted under, and carries
a reference count (`holds`). Dangling references stay pending at their key and count toward the
first row that takes that key.
"""

import itertools
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tunetally.functions.money import zero_if_null
from tunetally.operators import edits
from tunetally.operators.frames import union_all
from tunetally.operators.skew import has_hot_group, enable_skew_join, with_history
from tunetally.schemas import TIME
from tunetally.sources.scratch import materialize, materialize_and_aggregate

# Input columns that `resolve_edits` requires for each edit.
EDIT_COLUMNS = (
    "edit_id",
    "edited_at",
    "edit_type",
    "own_key",
    "own_type",  # Required earner type of the target row, or the type that an insert creates.
    "new_origin",  # For an insert, the origin of the new row.
    "other_key",  # The parent of an insert, the other side of a link or the new key of a rekey.
    "other_type",  # Required earner type of the parent or linked row.
    "needs_free",  # Whether the edit is rejected while its row is referenced.
    "holds_own",  # Whether a link references its own row as well as the linked row.
    "has_children",  # Whether deleting other rows can release references to its row.
)

_ROW_STATE_TYPE = (
    "struct<origin: string, earner_type: string, parent: string, holds: bigint>"
)
# An edit's view: the state of both rows, the number of released references to its own row and, for
# a delete, the origin of the row that took its row's parent key if that key had been dangling.
_VIEW_SCHEMA = {
    "own": _ROW_STATE_TYPE,
    "other": _ROW_STATE_TYPE,
    "released": "bigint",
    "adopter": "string",
}
# The effects an edit can write to a timeline, and the flags that mark them as provisional.
_EFFECT_SCHEMA = {
    "occupied": "boolean",
    "arrival": _ROW_STATE_TYPE,
    "hold": "bigint",
    "release": "int",
}
_UNCERTAINTY_SCHEMA = {"row_doubt": "int", "hold_doubt": "int"}
_ORDER_SCHEMA = {"edited_at": TIME, "edit_id": "bigint"}
_MAX_PASSES_PER_CHECKPOINT = 2
_POINTER_JUMPS_PER_CHECKPOINT = 2
_MIN_PRUNE_FRACTION = 0.3


def resolve_edits(pending_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each edit's edit_id, rejection `reason` (null if applied) and both rows' origins.

    `pending_df` has the `EDIT_COLUMNS`. `stored_df` has key, earner_type, parent (a key), holds and
    `has_row`, which is false for a key that is referenced but has no row.
    """
    has_row = col("has_row")
    initial_state = dict(
        occupied=when(has_row, True),
        arrival=when(has_row, struct("key", "earner_type", "parent", "holds")),
        waiting=when(~has_row, col("holds")),
    )
    effects_df = stored_df.select(
        "key",
        *_typed_columns(
            _ORDER_SCHEMA | _EFFECT_SCHEMA | {"waiting": "bigint"}, **initial_state
        ),
    )
    views_df = pending_df.select(
        "*", *_typed_columns(_VIEW_SCHEMA), lit(False).alias("settled")
    )
    timeline_pass = _Pass()
    updates_df = views_df.filter(_is_edit_type("update"))
    converged_df = _iterate_until_converged(
        timeline_pass, views_df.filter(~_is_edit_type("update")), effects_df
    )
    effects_df = _filter_required_effects(
        effects_df, timeline_pass.events(converged_df), updates_df
    )
    hot = has_hot_group(
        union_all([timeline_pass.events(updates_df), effects_df]), ["key"]
    )
    return union_all(
        [converged_df, timeline_pass.refresh(updates_df, effects_df, hot)]
    ).select(
        "edit_id",
        _rejection_reason().alias("reason"),
        coalesce("new_origin", "own.origin").alias("own_origin"),
        col("other.origin").alias("other_origin"),
    )


def _iterate_until_converged(
    timeline_pass: "_Pass", views_df: DataFrame, effects_df: DataFrame
) -> DataFrame:
    """Recompute the views until a pass changes none of them, and return the result."""
    settled_dfs, hot = [], True
    in_chain = isnotnull("via") & ~col("settled")
    progress_metrics = struct(
        count_if("changed"), count_if(in_chain), avg(col("settled").cast("int"))
    )
    for iteration in itertools.count():
        # Releases first appear in the second iteration. After that the timelines barely grow, so
        # skew is rechecked only while there is a hot key.
        if hot or iteration < 2:
            hot = has_hot_group(
                union_all([timeline_pass.events(views_df), effects_df]), ["key"]
            )
        for _ in range(1 if hot else min(2**iteration, _MAX_PASSES_PER_CHECKPOINT)):
            views_df = timeline_pass.refresh(views_df, effects_df, hot)
        views_df, (changed_count, chained_count, settled_fraction) = (
            materialize_and_aggregate(views_df, progress_metrics)
        )
        if not changed_count:
            return union_all([*settled_dfs, views_df])
        if chained_count:
            views_df = _propagate_rekey_chains(views_df)
        if settled_fraction >= _MIN_PRUNE_FRACTION:
            settled_dfs.append(views_df.filter("settled"))
            views_df = views_df.filter(~col("settled"))
            effects_df = materialize(
                _filter_required_effects(
                    effects_df, timeline_pass.events(settled_dfs[-1]), views_df
                )
            )


def _propagate_rekey_chains(views_df: DataFrame) -> DataFrame:
    """Propagate the row at the head of each rekey chain, adding the references gained on the way.

    `via` points to the preceding rekey, which would have moved the row to this key. Each step
    doubles the pointer distance. This is a no-op if all earlier views are correct, so it only
    speeds up convergence.
    """
    own, gained = col("own"), col("gained")
    row_on_arrival = own.withField("holds", own["holds"] - gained).alias("own")
    pointers_df = views_df.filter(_is_edit_type("rekey")).select(
        "edit_id", "via", "gained", row_on_arrival
    )
    unresolved_count = True
    has_predecessor = isnotnull("via") & isnotnull("earlier")
    while unresolved_count:
        for _ in range(_POINTER_JUMPS_PER_CHECKPOINT):
            predecessors_df = pointers_df.select(
                "edit_id", struct("via", gained, own)
            ).toDF("id", "earlier")
            # The head of a chain joins to itself, so null join keys do not skew one partition.
            pointers_df = pointers_df.join(
                predecessors_df, coalesce("via", "edit_id") == col("id"), "left"
            ).select(
                "edit_id",
                col("earlier.via").alias("via"),
                (
                    gained + when(has_predecessor, col("earlier.gained")).otherwise(0)
                ).alias("gained"),
                when(has_predecessor, col("earlier.own")).otherwise(own).alias("own"),
            )
        pointers_df, unresolved_count = materialize_and_aggregate(
            pointers_df, count("via")
        )
    propagated_row = own.withField("holds", own["holds"] + gained).alias("handed")
    resolved_row = when(_is_edit_type("rekey"), col("handed")).otherwise(own)
    joined_df = views_df.join(
        pointers_df.select("edit_id", propagated_row), "edit_id", "left"
    )
    return joined_df.withColumn("own", resolved_row).drop("handed")


def _filter_required_effects(
    effects_df: DataFrame, settled_events_df: DataFrame, views_df: DataFrame
) -> DataFrame:
    """Add the settled edits' effects to the known ones, keeping those an unsettled edit may read.

    Besides the effects on its own keys, an edit may read releases under any origin and the effects
    on any key that had been dangling.
    """
    new_effects_df = settled_events_df.select("key", *_ORDER_SCHEMA, *_EFFECT_SCHEMA)
    all_effects_df = union_all(
        [effects_df, new_effects_df.dropna(how="all", subset=list(_EFFECT_SCHEMA))]
    )
    edit_keys_df = views_df.select(explode(array("own_key", "other_key")).alias("key"))
    required_keys_df = edit_keys_df.union(
        effects_df.filter(isnotnull("waiting")).select("key")
    ).distinct()
    matched_effects_df = all_effects_df.filter(isnull("release")).join(
        enable_skew_join(required_keys_df, "key"), "key"
    )
    return matched_effects_df.unionByName(all_effects_df.filter(isnotnull("release")))


def _typed_columns(schema: dict[str, str], **values: Column) -> list[Column]:
    """Return one typed column per schema field, defaulting to null if no value is given."""
    return [
        values.get(name, lit(None)).cast(data_type).alias(name)
        for name, data_type in schema.items()
    ]


def _is_edit_type(*edit_types: str) -> Column:
    return col("edit_type").isin(*edit_types)


def _has_matching_row(side: str) -> Column:
    """Check that the row on `side` exists and has the earner type that the edit requires."""
    row = col(side)
    required_type = col(f"{side}_type")
    return row.isNotNull() & (
        required_type.isNull() | row["earner_type"].eqNullSafe(required_type)
    )


def _has_parent() -> Column:
    return isnull("other_key") | _has_matching_row("other")


def _depends_on_releases() -> Column:
    """Check whether the outcome depends on deletes of other rows, which may be on any timeline."""
    return col("needs_free") & col("has_children") & (zero_if_null("own.holds") > 0)


def _rejection_reason() -> Column:
    """Return the rejection reason given the edit's current view, or null if it is applied."""
    return (
        when(_is_edit_type("insert") & isnotnull("own"), edits.DUPLICATE)
        .when(_is_edit_type("insert"), when(~_has_parent(), edits.ORPHAN))
        .when(
            ~_has_matching_row("own")
            | (_is_edit_type("link") & ~_has_matching_row("other")),
            edits.UNKNOWN,
        )
        .when(col("needs_free") & (col("own.holds") > col("released")), edits.BLOCKED)
        .when(_is_edit_type("rekey") & isnotnull("other"), edits.DUPLICATE)
    )


def _releases_parent() -> Column:
    """Check whether applying the edit would release a reference to a parent row."""
    return _is_edit_type("delete") & col("own.parent").isNotNull()


def _events() -> Column:
    """Build an edit's read and write events for up to four timelines. Requires `reason`.

    A key is occupied after an otherwise valid insert or rekey into it, whether that edit was
    applied or rejected as a duplicate. It is empty after an unblocked rekey out of it, whether or
    not there was a row to move. Recording this eagerly lets a long history on one key converge in
    a few passes.
    """

    def build_event(side: str, key: Column, **values: Column) -> Column:
        schema = (
            {"reads_holds": "boolean", "carrier": "bigint"}
            | _EFFECT_SCHEMA
            | _UNCERTAINTY_SCHEMA
        )
        fields = _typed_columns(schema, **values)
        return struct(lit(side).alias("side"), key.alias("key"), *fields)

    is_applied = isnull("reason")
    is_unsettled = ~col("settled")
    own = col("own")
    is_insert = _is_edit_type("insert")
    is_rekey = _is_edit_type("rekey")
    is_removal = _is_edit_type("rekey", "delete")
    is_unblocked_rekey = (
        is_rekey & isnull("other") & ~col("reason").eqNullSafe(edits.BLOCKED)
    )
    vacates_key = is_unblocked_rekey | (is_removal & is_applied)
    new_row = struct("new_origin", "own_type", "other.origin", lit(0))
    own_key_event = build_event(
        "own",
        col("own_key"),
        reads_holds=is_removal,
        occupied=when(is_insert & _has_parent(), True).when(vacates_key, False),
        arrival=when(is_insert & is_applied, new_row),
        hold=when(col("holds_own") & is_applied, 1),
        row_doubt=(is_insert | is_removal) & is_unsettled,
        hold_doubt=col("holds_own") & is_unsettled,
    )
    other_key_event = build_event(
        "other",
        col("other_key"),
        carrier=when(is_unblocked_rekey, col("edit_id")),
        occupied=when(
            is_rekey & (is_applied | (col("reason") == edits.DUPLICATE)), True
        ),
        arrival=when(is_rekey & is_applied, own),
        hold=when(~is_rekey & is_applied, 1),
        row_doubt=is_rekey & is_unsettled,
        hold_doubt=~is_rekey & is_unsettled,
    )
    # A deleted row does not store its parent's current key, so key releases by the parent's origin.
    is_release = _releases_parent() & is_applied
    origin_key = when(_depends_on_releases(), own["origin"]).when(
        is_release, own["parent"]
    )
    return array(
        own_key_event,
        other_key_event,
        build_event("origin", origin_key, release=when(is_release, 1)),
        build_event("adopter", when(is_release, col("adopter")), release=lit(1)),
    )


def _on_arrival() -> dict[str, Column]:
    """Return the state captured for later events when a row, or a rekey without one, reaches a key.

    `offset` subtracts the references to the key's previous occupants and, for the first occupant,
    adds the dangling references that were still pending.
    """
    is_first_occupant = isnull("occupant") & (col("waited") > 0)
    offset = when(is_first_occupant, col("waited") - col("releases")).otherwise(
        0
    ) - col("held")
    is_occupancy_event = isnotnull("carrier") | isnotnull("occupied")
    return {
        "offset": when(isnotnull("arrival"), offset),
        "news": when(is_occupancy_event, struct("carrier", offset.alias("offset"))),
    }


def _readings() -> list[Column]:
    """Return the aggregations that build an edit's view from the history preceding its events."""
    side = col("side")
    reads_holds = col("reads_holds")
    ref_count = col("occupant.holds") + col("held") + col("occupant_offset")
    occupant = col("occupant").withField("holds", when(reads_holds, ref_count))
    row = when(col("is_occupied"), occupant)
    is_parent_release = (side == "origin") & isnotnull("release")
    released_count = when(
        (side == "origin") & ~is_parent_release, col("releases")
    ).otherwise(0)
    adopter = when(is_parent_release & (col("waited") > 0), col("occupant.origin"))
    uncertain_count = col("row_doubts") + when(
        reads_holds, col("hold_doubts")
    ).otherwise(0)
    affects_view = side.isin("own", "other") | (col("waited") > 0)
    predecessor_id = when(col("before.edit_type") == "rekey", col("last_news.carrier"))
    gained = when(predecessor_id.isNotNull(), col("held") + col("last_news.offset"))
    return [
        any_value(when(side == "own", row), True).alias("own"),
        any_value(when(side == "other", row), True).alias("other"),
        F.max(released_count).alias("released"),
        F.max(adopter).alias("adopter"),
        F.max(when(is_parent_release, col("key"))).alias("parent_read"),
        F.max(predecessor_id).alias("via"),
        zero_if_null(F.max(gained)).alias("gained"),
        F.max(when(affects_view, uncertain_count)).alias("doubts"),
        any_value("before", True).alias("before"),
    ]


class _Pass:
    """A pass over the timelines. Large column expressions are built once and reused every pass."""

    def __init__(self) -> None:
        previous_view = struct(
            *(col("before")[name].alias(name) for name in _VIEW_SCHEMA)
        )
        changed = (struct(*_VIEW_SCHEMA) != previous_view).alias("changed")
        self._reason = _rejection_reason()
        self._events = [
            struct(*EDIT_COLUMNS, *_VIEW_SCHEMA).alias("before"),
            inline(_events()),
        ]
        self._on_arrival = _on_arrival()
        self._readings = _readings()
        self._view = [
            *(col(f"before.{name}") for name in EDIT_COLUMNS),
            *_VIEW_SCHEMA,
            changed,
        ]
        has_read_parent = col("own.parent").eqNullSafe(col("parent_read"))
        needs_parent_lookup = (
            _releases_parent() & self._reason.isNull() & ~has_read_parent
        )
        self._settled = (
            (col("doubts") == 0) & ~_depends_on_releases() & ~needs_parent_lookup
        )

    def events(self, views_df: DataFrame) -> DataFrame:
        """Explode edits into timeline events. The `own` event keeps the input row in `before`."""
        return (
            views_df.withColumn("reason", self._reason)
            .select(*_ORDER_SCHEMA, *self._events)
            .filter("key IS NOT NULL")
            .withColumn("before", expr("CASE WHEN side = 'own' THEN before END"))
        )

    def refresh(
        self, views_df: DataFrame, effects_df: DataFrame, hot: bool
    ) -> DataFrame:
        """Recompute each edit's view and flag whether it has `changed` and is `settled`."""
        with_key_history = partial(
            with_history, keys=["key"], order=list(_ORDER_SCHEMA), hot=hot
        )
        history_df = with_key_history(
            union_all([self.events(views_df), effects_df]),
            latest={"is_occupied": "occupied", "occupant": "arrival"},
            totals={
                "held": "hold",
                "waited": "waiting",
                "releases": "release",
                "row_doubts": "row_doubt",
                "hold_doubts": "hold_doubt",
            },
        )
        history_df = with_key_history(
            history_df.withColumns(self._on_arrival),
            latest={"occupant_offset": "offset", "last_news": "news"},
            totals={},
        )
        refreshed_df = (
            history_df.filter("side IS NOT NULL")
            .groupBy("edit_id")
            .agg(*self._readings)
        )
        refreshed_df = refreshed_df.select(
            *self._view, "doubts", "parent_read", "via", "gained"
        )
        return refreshed_df.withColumn("settled", self._settled)
