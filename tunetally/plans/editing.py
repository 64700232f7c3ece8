"""Jobs that apply the edit feed to the catalog. Rejected edits are quarantined with a reason.

Inserts and links are append-only. A row's list attributes are stored in bridge tables, so updates
leave them unchanged and id changes cascade to them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, every, lit

from tunetally.operators import edits, listening, maintenance, names, rekeys, replay
from tunetally.operators.frames import union_all
from tunetally.operators.maintenance import filter_accepted
from tunetally.schemas import HOST, INSERT_SCHEMAS, JOB_FOREIGN_KEYS, ForeignKey
from tunetally.sources.dataset import Append, Dataset, Replace
from tunetally.sources.quarantine import quarantine
from tunetally.sources.scratch import materialize

FEED = "catalog_edits"


def _outcome(success_label: str) -> Column:
    return coalesce("reason", lit(success_label)).alias("outcome")


def _get_job_foreign_keys(data: Dataset) -> list[ForeignKey]:
    """Return the foreign keys of the job output tables that exist in this dataset."""
    return [key for key in JOB_FOREIGN_KEYS if data.folders(key.table)]


def conform_new_songs(spark: SparkSession, path: str) -> DataFrame:
    """Cast pending song inserts to the songs table schema. Unparseable values become null."""
    inserts_df = edits.select_edits(
        Dataset.open(spark, path)[FEED], "insert", ["songs"], "new_song"
    )
    return (
        edits.cast_to_table_schema(inserts_df, "songs", "edit_id")
        .drop("duration")
        .distinct()
    )


def insert_catalog_rows(spark: SparkSession, path: str) -> DataFrame:
    """Insert the valid songs, artists, hosts and episodes, and return each edit's outcome."""
    data = Dataset.open(spark, path)
    validated_df = materialize(
        union_all(
            maintenance.validate_inserts(data, entity, data[FEED])
            for entity in INSERT_SCHEMAS
        )
    )
    data.commit(
        *(
            Append(
                table,
                edits.cast_to_table_schema(filter_accepted(validated_df, table), table),
            )
            for table in INSERT_SCHEMAS
        ),
        quarantine("insert_catalog_rows", FEED, validated_df),
    )
    return validated_df.select("edit_id", "entity", "row_id", _outcome("inserted"))


def _run_updates(data: Dataset, entity: str, job: str) -> DataFrame:
    """Apply the latest valid update per row and field; return the table with an `updated` flag."""
    updates_df = edits.select_updates(data[FEED], entity).distinct()
    validated_df = materialize(maintenance.validate_updates(data, entity, updates_df))
    updated_df = maintenance.apply_updates(
        data[entity], filter_accepted(validated_df), entity
    )
    data.commit(Replace(entity, updated_df), quarantine(job, FEED, validated_df))
    return updated_df


def update_songs(spark: SparkSession, path: str) -> DataFrame:
    """Apply updates to songs' play counters and royalty rates."""
    songs_df = _run_updates(Dataset.open(spark, path), "songs", "update_songs")
    return songs_df.select("song_id", "current_plays", "royalty_rate", "updated")


def update_artist_listeners(spark: SparkSession, path: str) -> DataFrame:
    """Apply updates to artists' monthly listener counts."""
    artists_df = _run_updates(
        Dataset.open(spark, path), "artists", "update_artist_listeners"
    )
    return artists_df.select("artist_id", "monthly_listeners", "updated")


def update_host_cities(spark: SparkSession, path: str) -> DataFrame:
    """Apply updates to hosts' cities. An update without a value clears the city."""
    earners_df = _run_updates(
        Dataset.open(spark, path), "earners", "update_host_cities"
    )
    return earners_df.filter(col("earner_type") == HOST).select(
        "earner_id", "city", "updated"
    )


def increment_episode_listens(spark: SparkSession, path: str) -> DataFrame:
    """Add the feed's episode plays to the listen counters. Null counters stay null.

    Not idempotent: the feed is treated as a batch of new plays, so a rerun adds them again.
    """
    data = Dataset.open(spark, path)
    play_counts_df = materialize(
        listening.count_plays(data["play_events"], listening.EPISODE)
    )
    episodes_df = maintenance.increment_counter(
        data["episodes"], play_counts_df, ["episode_id"], "listens"
    )
    data.commit(Replace("episodes", episodes_df))
    return episodes_df.select("episode_id", "added", "listens")


def delete_catalog_rows(spark: SparkSession, path: str) -> DataFrame:
    """Delete the requested rows unless they are referenced, and return each row's outcome."""
    data = Dataset.open(spark, path)
    validated_df = materialize(maintenance.validate_deletes(data, data[FEED]))
    data.commit(
        *(
            Replace(
                table,
                maintenance.apply_deletes(
                    data[table], filter_accepted(validated_df, table), table
                ),
            )
            for table in edits.DELETABLE_ENTITIES
        ),
        quarantine("delete_catalog_rows", FEED, validated_df),
    )
    return validated_df.dropna(subset=["row_id"]).select(
        "entity", "row_id", _outcome("deleted")
    )


def link_artists_and_hosts(spark: SparkSession, path: str) -> DataFrame:
    """Link artists to songs and hosts to podcasts, and return all links with an `is_new` flag."""
    data = Dataset.open(spark, path)
    link_keys = ["entity", "row_id", "other_id"]
    validated_df = materialize(
        union_all(
            maintenance.validate_links(data, entity, data[FEED])
            for entity in edits.LINKABLE_ENTITIES
        )
    )
    existing_links_df = union_all(
        maintenance.get_existing_links(data, entity)
        for entity in edits.LINKABLE_ENTITIES
    )
    new_links_df = (
        filter_accepted(validated_df)
        .select(link_keys)
        .distinct()
        .join(existing_links_df, link_keys, "left_anti")
    )
    data.commit(
        *(
            Append(bridge.table, maintenance.to_bridge_rows(new_links_df, entity))
            for entity, bridge in maintenance.BRIDGE_TABLES.items()
        ),
        quarantine("link_artists_and_hosts", FEED, validated_df),
    )
    grouped_links = union_all(
        [existing_links_df, filter_accepted(validated_df)]
    ).groupBy(link_keys)
    return grouped_links.agg(every(col("edit_id").isNotNull()).alias("is_new"))


def rekey_cascade(spark: SparkSession, path: str) -> DataFrame:
    """Cascade id changes to all references in one commit, and return the affected row counts."""
    data = Dataset.open(spark, path)
    validated_df = materialize(
        rekeys.validate_rekeys(data, data[FEED], _get_job_foreign_keys(data))
    )
    id_mapping_df = filter_accepted(validated_df).withColumnsRenamed(
        {"row_id": "old_id", "other_id": "new_id"}
    )
    affected_counts_df = rekeys.count_affected_rows(data, id_mapping_df)
    updated_tables = rekeys.rekey(
        data, id_mapping_df, job_keys=_get_job_foreign_keys(data)
    )
    data.commit(
        *(Replace(table, df) for table, df in updated_tables.items()),
        quarantine("rekey_cascade", FEED, validated_df),
    )
    return affected_counts_df


def rename_cascade(
    spark: SparkSession, path: str, renames: DataFrame | None = None
) -> DataFrame:
    """Cascade genre, sponsor and guest renames in one commit; return outcomes and row counts.

    `renames` has the schema of the `name_edits` feed and defaults to that feed.
    """
    data = Dataset.open(spark, path)
    requests_df = data["name_edits"] if renames is None else renames
    validated_df = materialize(names.validate_renames(data, requests_df))
    updated_tables = names.rename(
        data, filter_accepted(validated_df).withColumnRenamed("name_kind", "kind")
    )
    data.commit(
        *(Replace(table, df) for table, df in updated_tables.items()),
        quarantine("rename_cascade", "name_edits", validated_df),
    )
    return validated_df.select("request_id", _outcome("renamed"), "n")


def unify_name_spellings(spark: SparkSession, path: str) -> DataFrame:
    """Normalize each genre, sponsor and guest to its most frequent spelling; return the changes."""
    data = Dataset.open(spark, path)
    variants_df = materialize(names.find_spelling_variants(names.spellings(data)))
    data.commit(
        *(Replace(table, df) for table, df in names.rename(data, variants_df).items())
    )
    return variants_df


def resolve_rekey_chains(spark: SparkSession, path: str) -> DataFrame:
    """Map each old id to the final id in its chain of requested rekeys, or null for a cycle."""
    return rekeys.resolve_chains(Dataset.open(spark, path)[FEED])


def replay_edit_feed(spark: SparkSession, path: str) -> DataFrame:
    """Apply all edits in time order, each against the preceding state, and return the outcomes."""
    data = Dataset.open(spark, path)
    validated_df = materialize(replay.validate_in_order(data, data[FEED]))
    updated_tables = replay.apply_in_order(
        data, validated_df, _get_job_foreign_keys(data)
    )
    data.commit(
        *(Replace(table, df) for table, df in updated_tables.items()),
        quarantine("replay_edit_feed", FEED, validated_df),
    )
    return validated_df.select(*edits.HEADER_COLUMNS, "other_id", _outcome("applied"))
