"""Migrate workspace IP access lists and network security group rules."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions.addresses import (
    parse_cidr_block,
    block_size,
    format_cidr,
    supernet_block,
)
from lakeferry.functions.documents import (
    INTEGER_STRING,
    DOCUMENT,
    RAW,
    canonical_json,
    to_json_text,
    with_parsed_document,
)
from lakeferry.functions.paths import last_segment
from lakeferry.functions.text import all_non_empty
from lakeferry.migration.outcome import MigratedEstate
from lakeferry.operators.compare import union_all
from lakeferry.operators.joins import skew_join
from lakeferry.operators.lineage import materialize
from lakeferry.plans.naming import derived_name
from lakeferry.run import Run
from lakeferry.session import run_concurrently, get_shuffle_partitions
from lakeferry.sources.estate import Estate
from lakeferry.sources.overlays import ADDRESS_LISTS
from lakeferry.sources.resources import get_requested_networks

_LIST_KEY = ["workspace_id", "list_type", "label"]
_LIST_TYPE_KEY = ["workspace_id", "list_type"]
_BLOCK_KEY = [*_LIST_TYPE_KEY, "block"]
_ZONE_KEY = [*_LIST_TYPE_KEY, "zone"]
# A zone is a CIDR block with this prefix length, so the number of zones equals the number of addresses per zone.
_ZONE_PREFIX_LENGTH = 16
_GROUP_KEY = ["workspace_id", "target_group"]
_RULE_KEY = ["workspace_id", "source_group", "position"]


def migrate_ip_access_lists(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Recreate the allow and block lists, and report each entry's number of previously uncovered addresses.

    An entry's action is `invalid`, `create` (new list), `exists` (already in its list) or `add`. An address counts as
    covered if a non-disabled destination list of the same type included it before the run. Changed lists are written
    to the destination table `ip_access_lists`, preserving their existing entries and `enabled` flag. Source lists
    are exported to `network/ip_access_lists` as JSON, and invalid entries are quarantined.
    """
    run = run or Run.start(spark)
    estate = MigratedEstate(input_dir, run, before_run=True)
    access_lists = materialize(_pair_access_lists(estate.table("ip_access_lists")))
    source_blocks = access_lists.select(
        *_LIST_TYPE_KEY, F.explode("blocks").alias("block")
    )
    destination_blocks = access_lists.filter("own.enabled IS NOT FALSE").select(
        *_LIST_TYPE_KEY, F.explode("own_blocks").alias("block")
    )
    lists_to_migrate = access_lists.filter("source IS NOT NULL")
    classified_entries = materialize(
        skew_join(
            _entries(lists_to_migrate),
            _count_covered_addresses(source_blocks, destination_blocks),
            _BLOCK_KEY,
            "left",
        ).select(
            *_LIST_KEY,
            "entry",
            format_cidr(F.col("block")).alias("cidr"),
            "action",
            (block_size(F.col("block")) - F.zeroifnull("covered")).alias(
                "lacking_addresses"
            ),
        )
    )
    source_lists = lists_to_migrate.select(
        "workspace_id", "label", "list_type", "source.*"
    )
    new_blocks = F.array_except(F.array_compact("blocks"), "own_blocks")
    changed_lists = lists_to_migrate.filter(
        F.isnull("own") | (F.size(new_blocks) > 0)
    ).select(
        *_LIST_KEY,
        F.expr("IF(own IS NULL, source.enabled, own.enabled) AS enabled"),
        F.concat(
            _address_ranges("own"), F.sort_array(F.transform(new_blocks, format_cidr))
        ).alias("address_ranges"),
    )
    run_concurrently(
        spark,
        lambda: run.export("network/ip_access_lists", file_format="json").replace(
            source_lists
        ),
        lambda: ADDRESS_LISTS.store(Estate(spark, input_dir), run, changed_lists),
        lambda: run.quarantine("ip_access_lists").replace(
            classified_entries.filter("action = 'invalid'").select(*_LIST_KEY, "entry")
        ),
    )
    return classified_entries


def _pair_access_lists(access_lists: DataFrame) -> DataFrame:
    """Pair each `source` list with its destination list (`own`) in one row, to avoid shuffling individual entries.

    `blocks` holds the CIDR block of each distinct source entry, or null if invalid; `own_blocks` holds the valid
    destination blocks, sorted. Lists with a null key column are never paired.
    """
    side = F.col("side")
    content = F.struct("enabled", "address_ranges")
    side_if_null_key = F.when(
        F.expr(" OR ".join(f"{name} IS NULL" for name in _LIST_KEY)), side
    )
    paired = access_lists.groupBy(*_LIST_KEY, side_if_null_key).agg(
        F.first(F.when(side == "source", content), ignorenulls=True).alias("source"),
        F.first(F.when(side == "destination", content), ignorenulls=True).alias("own"),
    )
    return paired.select(
        *_LIST_KEY,
        "source",
        "own",
        F.transform(_distinct_ranges("source"), parse_cidr_block).alias("blocks"),
        F.sort_array(
            F.array_compact(F.transform(_distinct_ranges("own"), parse_cidr_block))
        ).alias("own_blocks"),
    )


def _address_ranges(side: str) -> Column:
    return F.coalesce(f"{side}.address_ranges", F.array())


def _distinct_ranges(side: str) -> Column:
    return F.array_distinct(F.array_compact(_address_ranges(side)))


def _entries(paired_lists: DataFrame) -> DataFrame:
    """Explode the paired lists into one row per distinct source `entry`, with its `block` and `action`."""

    def classify_entry(entry: Column, block: Column) -> Column:
        action = (
            F.when(block.isNull(), "invalid")
            .when(F.isnull("own"), "create")
            .when(_sorted_array_contains(block, F.col("own_blocks")), "exists")
            .otherwise("add")
        )
        return F.struct(
            entry.alias("entry"), block.alias("block"), action.alias("action")
        )

    return paired_lists.select(
        *_LIST_KEY,
        F.inline(F.zip_with(_distinct_ranges("source"), "blocks", classify_entry)),
    )


def _sorted_array_contains(block: Column, sorted_blocks: Column) -> Column:
    """Check membership with a binary search, since `array_contains` would scan a long list once per source entry."""

    def advance_index(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_blocks, next_index) <= block, next_index).otherwise(
            index
        )

    bits = F.sequence(F.length(F.bin(F.size(sorted_blocks))) - 1, F.lit(0))
    return F.get(sorted_blocks, F.aggregate(bits, F.lit(0), advance_index)) == block


def _count_covered_addresses(wanted: DataFrame, present: DataFrame) -> DataFrame:
    """Count the addresses in each `wanted` block that are `covered` by `present` blocks, omitting zero counts.

    Small blocks are compared within their zone, then the per-zone totals are compared with the larger blocks.
    This keeps each group below 2**17 blocks, regardless of how many a workspace has.
    """
    block = F.col("block")
    tagged_blocks = [
        wanted.select(
            *_BLOCK_KEY, F.lit(0).alias("covered"), F.lit(True).alias("is_wanted")
        ),
        present.select(
            *_BLOCK_KEY,
            block_size(block).alias("covered"),
            F.lit(False).alias("is_wanted"),
        ),
    ]
    blocks = (
        union_all(tagged_blocks)
        .filter("block IS NOT NULL")
        .withColumn("zone", supernet_block(block, _ZONE_PREFIX_LENGTH))
    )
    small_blocks = blocks.filter("zone IS NOT NULL")
    zones = small_blocks.withColumns(
        {"block": F.col("zone"), "covered": F.lit(0), "is_wanted": F.lit(False)}
    )
    intra_zone_coverage = materialize(
        _compute_block_coverage(small_blocks.union(zones), _ZONE_KEY).filter(
            "is_wanted OR block = zone"
        )
    )
    large_blocks = blocks.filter("zone IS NULL").unionByName(
        intra_zone_coverage.filter("block = zone")
    )
    cross_zone_coverage = materialize(
        _compute_block_coverage(large_blocks, _LIST_TYPE_KEY)
        .withColumn("is_full", F.col("covered") == block_size(block))
        .filter("is_full OR is_wanted AND covered > 0")
    )
    return (
        intra_zone_coverage.filter("block != zone")
        .join(
            cross_zone_coverage.filter("is_full").selectExpr(
                *_LIST_TYPE_KEY, "block AS zone", "is_full"
            ),
            _ZONE_KEY,
            "left",
        )
        .select(
            *_BLOCK_KEY,
            F.when(F.col("is_full"), block_size(block))
            .otherwise(F.col("covered"))
            .alias("covered"),
        )
        .filter("covered > 0")
        .union(cross_zone_coverage.filter("is_wanted").select(*_BLOCK_KEY, "covered"))
    )


def _compute_block_coverage(blocks: DataFrame, group: list[str]) -> DataFrame:
    """Count the addresses in each distinct block that are `covered` in that block or any other in its group.

    Uses a sweep line over block starts and ends, with a running total of covered addresses. A partially covered
    block must not contain another block, and is added to the total at its end boundary.
    """
    # Repartition explicitly: partitions coalesced by the blocks' small shuffle size would spill when sorting boundaries.
    boundaries = (
        blocks.groupBy(*group, "block")
        .agg(
            F.max("covered").alias("covered"), F.bool_or("is_wanted").alias("is_wanted")
        )
        .repartition(get_shuffle_partitions(blocks.sparkSession), *group)
        .withColumn("size", block_size(F.col("block")))
        .withColumn("step", F.explode(F.lit([1, -1])))
        .withColumn("address", F.expr("IF(step = 1, block, block + 1) * size"))
    )
    # Break ties on address by sorting ends before starts, then smaller blocks first.
    sweep_window = Window.partitionBy(*group).orderBy(
        "address", "step", F.desc("block")
    )
    running_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    depth_delta = F.expr("IF(covered = size, step, 0)")
    address_delta = F.col("address") - F.lag("address").over(sweep_window)
    coverage_delta = F.when(
        F.sum(depth_delta).over(running_window) > depth_delta, address_delta
    ).otherwise(F.expr("IF(step = 1, 0, covered)"))
    return (
        boundaries.withColumn("gained", coverage_delta)
        .withColumn("reached", F.sum("gained").over(running_window))
        .groupBy(*group, "block", "is_wanted")
        .agg(F.expr("max(reached) - min(reached) AS covered"))
    )


def migrate_security_rules(
    spark: SparkSession, input_dir: str, run: Run | None = None
) -> DataFrame:
    """Merge the source network's security group rules into a single target group, and report conflicts.

    A rule missing a name or priority is `invalid`. It is a `duplicate` if it equals an earlier rule or one already in
    the target group, and a `conflict` if it shares its name, or its priority and direction, with such a rule. The
    rest are marked `create` and stored with the group's existing rules in the destination table `security_rules`.
    Invalid and conflicting rules are written in full to the export table `network/rules_to_review`.
    """
    estate, run = Estate(spark, input_dir), run or Run.start(spark)
    requests = (
        estate.requests()
        .filter(all_non_empty("dst_workspace"))
        .withColumn("target_group", derived_name("nsg"))
    )
    group_names = F.array_distinct(
        F.transform(
            "subnets.networkSecurityGroup.id", lambda group: last_segment(group)
        )
    )
    networks = get_requested_networks(requests, estate.table("cloud_resources"))
    groups = networks.select(*_GROUP_KEY, F.explode(group_names).alias("name"))
    source_rules = _extract_security_rules(
        estate.source("cloud_resources"), groups
    ).withColumnRenamed("name", "source_group")
    existing_rules = _extract_security_rules(
        estate.destination("cloud_resources"),
        requests.selectExpr(*_GROUP_KEY, "target_group AS name"),
    )
    table, existing_rules = run.destination("security_rules"), existing_rules.select(
        *_GROUP_KEY, "rule"
    )
    rules = materialize(
        _parse_rules(
            union_all(
                df
                for df in (source_rules, existing_rules, table.before())
                if df is not None
            )
        )
    )

    sort_key = F.struct("source_group", "position")
    match_keys = rules.selectExpr(
        "*",
        "stack(3, 'whole', digest, 'name', rule_name, 'slot', slot) AS (trait, value)",
    )
    match_keys = match_keys.filter(
        "value IS NOT NULL AND (is_valid OR source_group IS NULL)"
    )
    first_occurrences = match_keys.groupBy(*_GROUP_KEY, "trait", "value").agg(
        F.min(sort_key).alias("first")
    )
    collisions = (
        skew_join(match_keys, first_occurrences, [*_GROUP_KEY, "trait", "value"])
        .filter(sort_key != F.col("first"))
        .groupBy(*_RULE_KEY)
        .agg(F.expr("IF(bool_or(trait = 'whole'), 'duplicate', 'conflict') AS clash"))
    )
    classified_rules = materialize(
        rules.filter("source_group IS NOT NULL")
        .join(collisions, _RULE_KEY, "left")
        .withColumn(
            "action", F.expr("IF(is_valid, coalesce(clash, 'create'), 'invalid')")
        )
        .select(*_RULE_KEY, "rule_name", "priority", "target_group", "action", "rule")
    )
    merged_rules = union_all(
        [
            rules.filter("source_group IS NULL"),
            classified_rules.filter("action = 'create'"),
        ]
    )
    run_concurrently(
        spark,
        lambda: table.add_missing(
            merged_rules.select(*existing_rules.columns).distinct()
        ),
        lambda: run.export("network/rules_to_review").replace(
            classified_rules.filter("action IN ('invalid', 'conflict')")
        ),
    )
    return classified_rules.drop("rule")


def _extract_security_rules(resources: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the `position` and JSON text (`rule`) of every rule in the given security groups, matched by `name`."""
    nsg_resources = resources.filter("kind = 'nsg'").withColumnRenamed(
        "resource_name", "name"
    )
    parsed = with_parsed_document(
        nsg_resources.join(groups, ["workspace_id", "name"]), editable=True
    )
    exploded_rules = F.posexplode(DOCUMENT.read("$.securityRules", [RAW])).alias(
        "position", "rule"
    )
    return parsed.select(*groups.columns, exploded_rules).withColumn(
        "rule", to_json_text("rule")
    )


def _parse_rules(rules: DataFrame) -> DataFrame:
    name = DOCUMENT.read("$.name")
    priority = DOCUMENT.read("$.priority", INTEGER_STRING).try_cast("bigint")
    return with_parsed_document(rules, "rule").select(
        *rules.columns,
        name.alias("rule_name"),
        priority.alias("priority"),
        (name.isNotNull() & priority.isNotNull()).alias("is_valid"),
        F.concat(priority, F.to_json(F.array(DOCUMENT.read("$.direction")))).alias(
            "slot"
        ),
        F.sha2(canonical_json(DOCUMENT.read("$", RAW)), 256).alias("digest"),
    )
