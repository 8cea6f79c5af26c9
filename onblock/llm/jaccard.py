"""Find near-duplicate documents with an exact Jaccard similarity join on word shingles.

This is a grouped prefix join (Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins", 2012).
With shingles sorted by ascending frequency, the prefixes of two similar sets must overlap.
Documents with the same prefix and size form a *group*. Candidate pairs are generated and filtered
at the group level, and only the members of the remaining group pairs are compared.

Pairs are never materialized as rows. The most typical document of each prefix run is its *hub*,
and all groups with that run are assigned to it. Each hub's members are hash-partitioned into
slices, which are joined in tiles of bounded size:

1. Every slice is joined with itself and the hub. This fully resolves small hubs, and connects any
   number of near-duplicates through their hub in linear time.
2. If many members remain disconnected because their hub is a poor match, the members are rehashed
   with a new salt and each slice is self-joined again. This connects near-duplicates across
   slices, also in linear time.
3. The members outside their hub's largest component are joined with all slices.

Only pairs that are already connected are skipped, so the connected components are exact. Counting
links additionally requires joining every slice with every other.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from onblock.llm.batches import map_groups
from onblock.llm.documents import select_id_and_text, deduplicate_by_id
from onblock.llm.jaccard_tile import count_tile, link_tile
from onblock.llm.shingles import ShingleSets, build_shingle_sets
from onblock.operators.components import find_connected_components
from onblock.operators.skew import lookup_join
from onblock.sources.scratch import materialize, materialize_last

_SET_COLUMNS = ("size", "shared", "runs", "weights", "prefix_length")
_TILE_KEYS = ["hub", "probing_slice", "indexed_slice"]
_TILE_COLUMNS = (*_TILE_KEYS, "probing", "indexed", "component", *_SET_COLUMNS)
_RUNS_PER_MEMBER = 1000


def _build_prefix_sets(shingle_sets: ShingleSets, percent: int) -> DataFrame:
    """Return the sets with enough shared shingles to match, with their `group` and `twins` keys.

    Sets with the same `twins` key, such as exact duplicates, match each other and differ only in
    shingles unique to one document. They can be collapsed to a single representative.
    """
    size = col("size")
    shared = col("shared")
    ordered = col("ordered")

    def accumulate_prefix(acc: Column, weight: Column) -> Column:
        in_prefix = (100 * acc.left >= percent * size).cast("int")
        return struct((acc.left - weight).alias("left"), (acc.n + in_prefix).alias("n"))

    initial = struct(shared.alias("left"), lit(0).alias("n"))
    prefix_length = aggregate(ordered.weight, initial, accumulate_prefix).n
    can_collapse = 100 * shared >= percent * (2 * size - shared)
    return (
        shingle_sets.runs.groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("frequency", "run", "weight"))).alias(
                "ordered"
            ),
            F.sum("weight").alias("shared"),
            F.sum(col("weight") * ceil(log2("frequency"))).alias("familiarity"),
        )
        .join(shingle_sets.sizes, "doc_id")
        .filter(100 * shared >= percent * size)
        .select(
            "doc_id",
            "size",
            "shared",
            ordered.run.alias("runs"),
            ordered.weight.alias("weights"),
            prefix_length.alias("prefix_length"),
            (col("familiarity") / size).alias("typicality"),
            xxhash64(size, shared, F.slice(ordered, 1, prefix_length)).alias("group"),
            xxhash64(when(~can_collapse, col("doc_id")), ordered).alias("twins"),
        )
    )


def _find_candidate_hubs(members: DataFrame, percent: int) -> DataFrame:
    """Return each group's prefix runs that could produce a match, with the hub of each run."""
    prefix = F.slice(arrays_zip("runs", "weights"), 1, col("prefix_length"))
    groups = members.groupBy("group").agg(
        first("size").alias("size"),
        first("shared").alias("shared"),
        first(prefix).alias("prefix"),
        F.max(struct("typicality", "doc_id")).alias("leader"),
    )
    weight = col("entry.weights")
    offset = F.sum(weight).over(Window.partitionBy("group").orderBy("place")) - weight
    max_match_size = (100 + percent) * (col("shared") - offset) / percent - col("size")
    postings = groups.select("*", posexplode("prefix").alias("place", "entry")).select(
        "group",
        "size",
        "leader",
        col("entry.runs").alias("run"),
        max_match_size.alias("reach"),
    )
    run_stats = postings.groupBy("run").agg(
        F.max("leader").doc_id.alias("hub"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    is_candidate = (col("reach") >= col("least_size")) & (
        col("size") <= col("most_reach")
    )
    return (
        lookup_join(postings, run_stats, "run")
        .filter(is_candidate)
        .select("hub", "group", "run")
    )


def _tile_load() -> Column:
    """Sum the tile capacity that members use. A member with many runs counts as several."""
    return F.sum(ceil(F.size("runs") / _RUNS_PER_MEMBER))


def _hash_slice(slice_count_col: str, deal: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(deal)), col(slice_count_col))


def _all_slices(slice_count_col: str) -> Column:
    return sequence(lit(0), col(slice_count_col) - 1)


def _link_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    tiles = tiles.select(*_TILE_COLUMNS)
    return map_groups(
        tiles, _TILE_KEYS, partial(link_tile, percent), "node long, parent long"
    )


def _tiles_within_slices(assignments: DataFrame, deal: int = 0) -> DataFrame:
    is_hub = col("doc_id") == col("hub")
    slices = when(is_hub, _all_slices("slices")).otherwise(
        array(_hash_slice("slices", deal))
    )
    return assignments.withColumn("probing_slice", explode(slices)).withColumns(
        {
            "indexed_slice": col("probing_slice"),
            "probing": lit(True),
            "indexed": lit(True),
            "component": col("doc_id"),
        }
    )


def _join_component(
    rows: DataFrame, roots: DataFrame, join_key: str, name: str
) -> DataFrame:
    joined = rows.join(roots.toDF(join_key, name), join_key, "left")
    return joined.withColumn(name, coalesce(name, join_key))


def _tile_grid(assignments: DataFrame, probe_filter: Column) -> DataFrame:
    """Pair each hub's `apart` slices of filtered members with the `slices` of all its members."""
    probing = assignments.filter(probe_filter).select(
        "*",
        _hash_slice("apart").alias("probing_slice"),
        explode(_all_slices("slices")).alias("indexed_slice"),
        lit(True).alias("probing"),
    )
    indexed = assignments.select(
        "*",
        explode(_all_slices("apart")).alias("probing_slice"),
        _hash_slice("slices").alias("indexed_slice"),
        lit(False).alias("probing"),
    )
    return probing.unionByName(indexed).withColumn("indexed", ~col("probing"))


def _unresolved_hub_assignments(
    assignments: DataFrame, roots: DataFrame, tile_members: int
) -> DataFrame:
    """Return the assignments to hubs that still have multiple components.

    `main` is the hub's largest component, and `apart` is the number of slices the others need.
    """
    labelled = materialize(_join_component(assignments, roots, "doc_id", "component"))
    loads = labelled.groupBy("hub", "component").agg(_tile_load().alias("load"))
    hubs = loads.groupBy("hub").agg(
        F.max(struct("load", "component")).component.alias("main"),
        ceil((F.sum("load") - F.max("load")) / tile_members).alias("apart"),
    )
    return labelled.join(materialize(hubs.filter(col("apart") > 0)), "hub")


def _multi_member_hubs(assignments: DataFrame, tile_members: int) -> DataFrame:
    """Return the hubs with more than one member, and the number of `slices` each needs."""
    hub_sizes = assignments.groupBy("hub").agg(
        count("*").alias("visitors"), ceil(_tile_load() / tile_members).alias("slices")
    )
    return materialize(hub_sizes.filter(col("visitors") > 1))


def _with_link_counts(members: DataFrame, percent: int, tile_members: int) -> DataFrame:
    hub_runs = collect_set("run").alias("hub_runs")
    hubs = materialize(
        _find_candidate_hubs(members, percent).groupBy("hub", "group").agg(hub_runs)
    )
    assignments = members.join(hubs, "group").withColumn("component", col("doc_id"))
    sliced = assignments.join(
        _multi_member_hubs(assignments, tile_members), "hub"
    ).withColumn("apart", col("slices"))
    tiles = _tile_grid(sliced, lit(True)).select(*_TILE_COLUMNS, "copies", "hub_runs")
    counts = map_groups(
        tiles, _TILE_KEYS, partial(count_tile, percent), "doc_id long, links long"
    )
    totals = counts.groupBy("doc_id").agg(F.sum("links").alias("links"))
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return materialize(
        members.join(totals, "doc_id", "left").withColumn("n_links", n_links)
    )


def _member_roots(members: DataFrame, percent: int, tile_members: int) -> DataFrame:
    hubs = materialize(
        _find_candidate_hubs(members, percent).select("hub", "group").distinct()
    )
    assignments = members.join(hubs, "group")
    hub_sizes = _multi_member_hubs(assignments, tile_members)
    roots = find_connected_components(
        _link_tiles(_tiles_within_slices(assignments.join(hub_sizes, "hub")), percent)
    )
    large_hubs = hub_sizes.filter(col("slices") > 1)
    if large_hubs.isEmpty():
        return roots
    unresolved = _unresolved_hub_assignments(
        assignments.join(large_hubs, "hub"), roots, tile_members
    )
    to_rehash = unresolved.filter(col("apart") > 1)
    if not to_rehash.isEmpty():
        tiles = _tiles_within_slices(to_rehash, deal=1)
        roots = find_connected_components(roots.union(_link_tiles(tiles, percent)))
        unresolved = _unresolved_hub_assignments(
            unresolved.drop("component", "main", "apart"), roots, tile_members
        )
    tiles = _tile_grid(unresolved, col("component") != col("main"))
    return find_connected_components(roots.union(_link_tiles(tiles, percent)))


def similarity_components(
    docs: DataFrame,
    shingle_size: int = 5,
    percent: int = 80,
    tile_members: int = 500,
    hot_frequency: int = 1000,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles` and `component_id` (the component's minimum id) per document.

    Each document is a set of distinct shingles of `shingle_size` words, with ASCII letters
    lowercased. A shorter text is a single shingle. An empty or null text has no shingles and
    matches nothing. Two documents are linked if their Jaccard similarity is at least `percent`
    percent. Shingles are compared by 64-bit hashes.

    `count_links` adds `n_links`, the number of other documents each one is linked to. Exact
    duplicates are counted in bulk, but near-duplicates must then be compared pairwise, in
    quadratic time.

    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the maximum text.
    `tile_members` and `hot_frequency` only tune the tasks and do not affect the result.
    """
    if shingle_size < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100.")

    def build_components() -> DataFrame:
        shingle_sets = build_shingle_sets(
            deduplicate_by_id(select_id_and_text(docs)), shingle_size, hot_frequency
        )
        prefix_sets = materialize(_build_prefix_sets(shingle_sets, percent))
        members = materialize(
            prefix_sets.groupBy("group", "twins").agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                *(first(name).alias(name) for name in (*_SET_COLUMNS, "typicality")),
            )
        )
        roots = _member_roots(members, percent, tile_members)
        count_cols = ["n_links"] if count_links else []
        if count_links:
            members = _with_link_counts(members, percent, tile_members)
        labels = _join_component(members, roots, "doc_id", "component")
        labelled = prefix_sets.select("doc_id", "group", "twins").join(
            labels.select("group", "twins", "component", *count_cols),
            ["group", "twins"],
        )
        return shingle_sets.sizes.join(labelled, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "doc_id").alias("component_id"),
            *(coalesce(name, lit(0)).alias(name) for name in count_cols),
        )

    return materialize_last(build_components)


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each component, plus all rows with a null id."""
    components = similarity_components(docs, shingle_size, percent)
    duplicate_ids = materialize(
        components.filter("doc_id <> component_id").select("doc_id")
    )
    unique_by_id = deduplicate_by_id(docs)
    deduplicated = unique_by_id.join(
        duplicate_ids, unique_by_id["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))
