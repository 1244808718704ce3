"""Remove exact and near-duplicate lines across a corpus.

1. Normalise the lines and collapse identical ones into a single node, regardless of their count.
2. Filter out nodes with too many word 4-grams that occur nowhere else.
3. Assign each remaining node to one bucket for each of its rarest bigrams (prefix filtering), using
   enough bigrams that similar lines always share a bucket (see ``LineSimilarity.unshared_runs``).
4. Verify each candidate against its bucket's hub, which connects a large cluster of similar lines
   in linear time. Then verify the bucket members that are still unconnected against the rest, so
   no bucket is capped and no edge is missed. Those pairs are evaluated during the join and never
   materialised, so disk usage grows only with the number of lines.
5. Keep the first occurrence in each connected component, ordered by ``doc_id`` and line number.

The clusters match those of an all-pairs comparison. Only built-in Spark functions are used.

Edge cases: lines without a letter or digit are always kept, and null or empty texts are unchanged.
Rows with a null ``doc_id`` are excluded from matching and pass through unchanged. Duplicate rows
count as one document and receive the same edits. Different texts with the same ``doc_id`` are
ordered by hash. Empty input returns no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    getbit,
    greatest,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tripmart.llm.buckets import select_bucket_hubs, find_distinct_buckets
from tripmart.llm.components import add_edges, connected_components, with_component
from tripmart.llm.documents import apply_text_edits, keyed_texts
from tripmart.llm.expressions import remove_at_positions
from tripmart.llm.line_similarity import (
    LineSimilarity,
    outline,
    spelling,
    word_hashes,
    explode_word_ngrams,
    truncate_word_hashes,
)
from tripmart.llm.recurrence import hash_owner_id, count_recurring_entries
from tripmart.llm.workspace import Workspace, stored, tuned
from tripmart.operators.joins import Lookup
from tripmart.session import get_shuffle_parallelism

# Composite key that identifies a normalised line with 128 bits of hash.
_LINE_KEY_COLUMNS = ["digest", "second_digest", "n_words"]
_POSITION_COLUMNS = ["doc_id", "content", "line_no"]
# Word hashes repeat individually, rarely in long runs, so the default codec compresses them poorly.
_WORDS_CODEC = "zstd"
# 4-grams rarely repeat by chance. Bigram buckets separate lines that share only a passage.
_SCREEN_WORDS, _BUCKET_WORDS = 4, 2
_COUNT_RATIO, _BUCKET_BITS = 1.125, 55
_BAND_RATIO = 1.25
# Each hub's pairs are partitioned over a square grid of tiles. Every line is replicated along one
# side, so the side length is capped and the tiles grow instead once it is reached.
_TILE_LINES, _LONGEST_SIDE = 256, 16
# Let AQE use a shuffled hash join, avoiding sorts, when all partitions of one side are small enough.
_HASH_JOIN_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "8m",
}


def _extract_line_occurrences(docs: DataFrame) -> DataFrame:
    """Return the document key fields, ``line_no``, ``words`` and line key of each line with words."""
    texts = keyed_texts(docs.filter(col("doc_id").isNotNull()))
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    # Exploding keeps the optimizer from normalising each line a second time for the filter.
    words = explode(array(word_hashes("line"))).alias("words")
    tokenized = lines.select("document.*", "line_no", words).filter(size("words") > 0)
    return tokenized.withColumns(
        {
            "digest": xxhash64("words"),
            "second_digest": xxhash64(lit(1), "words"),
            "n_words": size("words").cast("long"),
        }
    ).withColumn("words", truncate_word_hashes("words"))


def _screened(
    nodes: DataFrame, similarity: LineSimilarity, work: Workspace
) -> DataFrame:
    """Return each ``node`` with enough recurring n-grams to possibly match another node."""
    ngram_size = similarity.run_width(_SCREEN_WORDS)
    keyed_nodes = nodes.withColumn("owner", hash_owner_id(col("node")))
    n_ngrams = col("n_words") + ngram_size - 1
    ngrams = explode_word_ngrams(keyed_nodes.select("owner", "words"), ngram_size)
    recurring_counts = count_recurring_entries(
        ngrams, nodes.agg(F.sum(n_ngrams)).first()[0] or 0, work
    )
    return work.store(
        recurring_counts.join(keyed_nodes.select("owner", "node", "n_words"), "owner")
        .filter(
            n_ngrams - col("recurring")
            <= similarity.unshared_runs(col("n_words"), ngram_size)
        )
        .select("node")
    )


def _candidates(
    lines: DataFrame, similarity: LineSimilarity, work: Workspace
) -> DataFrame:
    """Return the ``bucket`` and ``node`` of lines that share one of their rarest n-grams.

    Prefix filtering: every line sorts its n-grams in the same global order and keeps one more than
    a similar line can lack, so the rarest n-gram that two similar lines share is in both prefixes.
    """
    ngram_size = similarity.run_width(_BUCKET_WORDS)
    ngrams = explode_word_ngrams(lines.select("node", "words"), ngram_size).drop(
        "start"
    )
    counts = work.store(ngrams.groupBy("bucket").count().filter(col("count") > 1))
    # Put the log-scaled count in the bucket ID's high bits, so a numeric sort orders by frequency.
    frequency_bits = shiftleft(floor(log(_COUNT_RATIO, "count")), _BUCKET_BITS)
    sortable_bucket = frequency_bits + shiftrightunsigned("bucket", 64 - _BUCKET_BITS)
    ranked = sort_array(collect_list("bucket")).alias("ranked")
    # N-grams that occur only once rank first and need no bucket.
    n_singletons = col("n_words") + ngram_size - 1 - size("ranked")
    prefix_size = greatest(
        similarity.unshared_runs(col("n_words"), ngram_size) + 1 - n_singletons, lit(0)
    )
    prefix = array_distinct(F.slice("ranked", 1, prefix_size.cast("int")))
    entries = (
        ngrams.join(counts, "bucket")
        .select("node", sortable_bucket.alias("bucket"))
        # Each join task sees too few n-grams per line for partial aggregation to pay off.
        .repartition("node")
        .groupBy("node")
        .agg(ranked)
        .join(lines.select("node", "n_words"), "node")
        .select("node", explode(prefix).alias("bucket"))
    )
    return find_distinct_buckets(work.store(entries), work)


def _build_hub_memberships(
    lines: DataFrame, similarity: LineSimilarity, work: Workspace
) -> DataFrame:
    """For each ``hub`` and other ``node``, list the hub's ``buckets`` that contain the node."""
    members = work.store(_candidates(lines, similarity, work))
    return (
        members.join(select_bucket_hubs(members, work), "bucket")
        .filter(col("node") != col("hub"))
        .groupBy("hub", "node")
        .agg(collect_list("bucket").alias("buckets"))
    )


def _links_to_hubs(
    spokes: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return edges for similar hub-node pairs, prefiltering pairs before shuffling ``spelling``."""
    return (
        spokes.join(lines.select("node", "outline").toDF("hub", "hub_outline"), "hub")
        .join(lines.select("node", "outline", "spelling"), "node")
        .filter(similarity.may_match(col("hub_outline"), col("outline")))
        .join(lines.select("node", "spelling").toDF("hub", "hub_spelling"), "hub")
        .filter(similarity.matches(col("hub_spelling"), col("spelling")))
        .select(col("hub").alias("left"), col("node").alias("right"))
    )


def _column_pair(name: str) -> tuple[Column, Column]:
    return col(f"one.{name}"), col(f"other.{name}")


def _join_with_condition(
    one: DataFrame, other: DataFrame, join_keys: list[str], test: Column, how: str
) -> DataFrame:
    """Join on ``join_keys`` and the predicate ``test``, which references both sides via ``_column_pair``."""
    key_conditions = [left == right for left, right in map(_column_pair, join_keys)]
    return one.alias("one").join(other.alias("other"), [*key_conditions, test], how)


def _is_candidate_pair(similarity: LineSimilarity) -> Column:
    left_component, right_component = _column_pair("component")
    return (left_component != right_component) & similarity.may_match(
        *_column_pair("outline")
    )


def _find_unresolved_memberships(
    spokes: DataFrame,
    lines: DataFrame,
    components: DataFrame,
    similarity: LineSimilarity,
    work: Workspace,
) -> DataFrame:
    """Return the hub memberships that share a bucket with a candidate match in another component.

    At least one node of such a pair is disconnected from the hub (``is_stray``), so connected nodes
    are compared only with disconnected ones. The semi joins stop at the first match.
    """
    hub_components = with_component(spokes, components, "hub").withColumnRenamed(
        "component", "home"
    )
    memberships = work.store(
        hub_components.join(
            with_component(lines.select("node", "outline"), components), "node"
        )
        .withColumn("is_stray", col("component") != col("home"))
        .drop("home")
    )
    entries = memberships.withColumn("bucket", explode("buckets")).drop("buckets")
    disconnected = work.store(
        _join_with_condition(
            entries.filter("is_stray"),
            entries,
            ["bucket"],
            _is_candidate_pair(similarity),
            "left_semi",
        )
        .groupBy(*memberships.drop("buckets").columns)
        .agg(collect_list("bucket").alias("buckets"))
    )
    is_candidate = when(
        _is_candidate_pair(similarity), arrays_overlap(*_column_pair("buckets"))
    )
    connected = _join_with_condition(
        memberships.filter(~col("is_stray")),
        disconnected,
        ["hub"],
        is_candidate,
        "left_semi",
    )
    return disconnected.unionByName(connected)


def _assign_secondary_hubs(unresolved: DataFrame) -> DataFrame:
    """Pair nodes with secondary hubs, choosing one hub by hash per bucket and length band.

    This keeps the work linear for a cluster of similar lines whose primary hubs lie outside it.
    """
    # Offset the band boundaries per bucket so that a fixed boundary does not split a cluster.
    band = floor(log(_BAND_RATIO, "outline.n_words") + pmod("bucket", 64) / 64)
    entries = unresolved.withColumn("bucket", explode("buckets")).withColumn(
        "band", band
    )
    secondary_hub = min_by(
        struct("node", "component"), xxhash64("bucket", "node")
    ).alias("drawn")
    return (
        entries.join(
            entries.groupBy("bucket", "band").agg(secondary_hub), ["bucket", "band"]
        )
        .filter(col("component") != col("drawn.component"))
        .select(col("drawn.node").alias("hub"), "node")
        .distinct()
    )


def _find_cross_component_edges(
    unresolved: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the pairs of components connected by two similar lines that share a hub."""
    grid_size = least(ceil(count("*") / _TILE_LINES), lit(_LONGEST_SIDE))
    with_grid_size = unresolved.join(
        unresolved.groupBy("hub").agg(grid_size.alias("side")), "hub"
    )
    tile_keys = ["hub", "row", "column"]

    def replicate_to_tiles(hashed_axis: str, replicated_axis: str) -> DataFrame:
        return (
            with_grid_size.withColumn(hashed_axis, pmod(xxhash64("node"), "side"))
            .withColumn(replicated_axis, explode(sequence(lit(0), col("side") - 1)))
            .repartition(get_shuffle_parallelism(unresolved.sparkSession), *tile_keys)
        )

    is_canonical_pair = ~col("other.is_stray") | (col("one.node") < col("other.node"))
    is_candidate = (
        is_canonical_pair
        & _is_candidate_pair(similarity)
        & arrays_overlap(*_column_pair("buckets"))
    )
    is_match = when(is_candidate, similarity.matches(*_column_pair("spelling")))
    disconnected = replicate_to_tiles("row", "column").filter("is_stray")
    edges = _join_with_condition(
        disconnected, replicate_to_tiles("column", "row"), tile_keys, is_match, "inner"
    )
    return edges.select(*_column_pair("component")).toDF("left", "right").distinct()


def _flag_listed_nodes(df: DataFrame, listed_nodes: DataFrame) -> DataFrame:
    """Add an ``is_listed`` column indicating whether each row's ``node`` is in ``listed_nodes``.

    Node IDs form long contiguous ranges, so their bitmap is compact. As long as it is small enough
    to broadcast, the rows and their word arrays are not shuffled.
    """
    block = shiftright("node", 6)
    bit = col("node").bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    bitmap = listed_nodes.groupBy(block.alias("block")).agg(bit_or(mask).alias("bits"))
    joined = Lookup.measured(bitmap).join(df.withColumn("block", block), ["block"])
    is_listed = getbit(zeroifnull("bits"), bit) == 1
    return joined.select(*df.columns, is_listed.alias("is_listed"))


def _find_candidate_lines(
    docs: DataFrame, similarity: LineSimilarity, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return nodes that pass the n-gram filter, and the positions of those and of exact duplicates.

    The table holding every line's words is the largest intermediate. It is written once, with one
    occurrence of each line representing its node, and deleted as soon as the results are stored.
    """
    with Workspace(docs.sparkSession, "words") as scratch:
        with_node_ids = _extract_line_occurrences(docs).withColumn(
            "node", monotonically_increasing_id()
        )
        occurrences = scratch.store(with_node_ids, _WORDS_CODEC)
        duplicate_keys = scratch.store(
            occurrences.groupBy(*_LINE_KEY_COLUMNS)
            .agg(count("*").alias("copies"), F.min("node").alias("original"))
            .filter(col("copies") > 1)
        )
        duplicates = work.store(
            occurrences.join(duplicate_keys, _LINE_KEY_COLUMNS).select(
                "node", "original", *_POSITION_COLUMNS
            )
        )
        nodes = _flag_listed_nodes(
            occurrences, duplicates.filter("node != original")
        ).filter("NOT is_listed")
        candidates = _flag_listed_nodes(
            occurrences, _screened(nodes, similarity, scratch)
        ).filter("is_listed")
        encodings = spelling(col("words")).alias("spelling"), outline(
            col("words")
        ).alias("outline")
        encoded = candidates.select(
            "node", *_POSITION_COLUMNS, "n_words", "words", *encodings
        )
        lines = work.store(encoded, _WORDS_CODEC)
    positions = duplicates.select(col("original").alias("node"), *_POSITION_COLUMNS)
    return lines, positions.union(lines.select("node", *_POSITION_COLUMNS))


def _cluster_lines(
    lines: DataFrame, similarity: LineSimilarity, work: Workspace
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that matches another."""
    with Workspace(lines.sparkSession, "buckets") as scratch:
        spokes = work.store(_build_hub_memberships(lines, similarity, scratch))
    components = connected_components(_links_to_hubs(spokes, lines, similarity), work)
    with Workspace(lines.sparkSession, "strays") as scratch:
        unresolved = work.store(
            _find_unresolved_memberships(spokes, lines, components, similarity, scratch)
        )
    unresolved_lines = work.store(
        lines.drop("words").join(unresolved, "node", "left_semi")
    )
    secondary_edges = _links_to_hubs(
        _assign_secondary_hubs(unresolved), unresolved_lines, similarity
    )
    components = work.store(add_edges(components, secondary_edges, work))
    unresolved = with_component(unresolved.drop("component"), components)
    with_spelling = work.store(
        unresolved.join(unresolved_lines.select("node", "spelling"), "node")
    )
    return add_edges(
        components, _find_cross_component_edges(with_spelling, similarity), work
    )


def find_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the lines to remove: ``document``, ``line_no``, ``kept_doc_id`` and ``kept_line_no``."""
    with tuned(docs.sparkSession, _HASH_JOIN_CONF), Workspace(
        docs.sparkSession, "lines"
    ) as work:
        lines, positions = _find_candidate_lines(docs, similarity, work)
        clustered = work.store(
            with_component(positions, _cluster_lines(lines, similarity, work))
        )
        position = struct(*_POSITION_COLUMNS)
        first_occurrences = work.store(
            clustered.groupBy("component").agg(F.min(position).alias("kept"))
        )
        duplicates = clustered.join(first_occurrences, "component").filter(
            position != col("kept")
        )
        removals = duplicates.select(
            struct("doc_id", "content").alias("document"),
            "line_no",
            col("kept.doc_id").alias("kept_doc_id"),
            col("kept.line_no").alias("kept_line_no"),
        )
        return stored(removals.distinct(), "repeated-lines")


def remove_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove duplicate lines. A text left with none becomes empty, or is dropped if ``drop_emptied``."""

    def remove_lines(text: Column, line_numbers: Column) -> Column:
        return concat_ws("\n", remove_at_positions(split(text, "\n"), line_numbers))

    duplicates_by_doc = find_repeated_lines(docs, similarity).groupBy("document")
    edits = duplicates_by_doc.agg(collect_list("line_no").alias("edit"))
    return apply_text_edits(docs, edits, remove_lines, drop_emptied)
