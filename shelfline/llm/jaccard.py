"""Exact Jaccard similarity join on word n-grams, and the connected components of its links.

1. Deduplicate identical shingle sets, so exact duplicates cost the same as one document.
2. Prune sets with too many private (unshared) shingles to reach the threshold.
3. Sort the remaining sets' tokens in one global order, rarest first. Similar sets must then share a
   token in their prefixes (prefix filtering), which forms the top level of the prefix tree.
4. Group sets by anchor. A set's home anchor is its most frequent prefix token. It also probes the
   lower home anchors of sets that share a prefix token, so each pair is compared in one place only.
5. Split skewed anchors into pieces of bounded size. Each task joins two pieces with ``prefix_tree``
   and emits link counts and a spanning forest instead of materializing the pairs.
6. If only components are needed, first join a skewed anchor with one of its pieces. Sets connected
   by this pass are not compared with each other, so near-duplicates take linear time.
7. If link counts are also needed, find each skewed anchor's core: sets so close to the anchor's
   majority tokens that they must form a clique. Count those links without pairwise comparison.

No step introduces false negatives. Shingles use 58-bit hashes and sets use 128-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfline.llm.prefix_tree import find_similar_sets
from shelfline.llm.shingles import (
    describe_sets,
    count_private_shingles,
    extract_shingles,
)
from shelfline.llm.tasks import (
    broadcast_if_small,
    checkpoint_to_storage,
    select_text_rows,
)
from shelfline.operators.components import connected_components
from shelfline.operators.joins import semi_join, lookup, filter_not_null
from shelfline.operators.picks import last_per_key

_DIGEST_COLUMNS = ["set_key", "set_check"]
_ROW_KEY = ["doc_id", "text_key"]
_HASH_BITS = 58
_MAX_THRESHOLD_DENOMINATOR = 10**6


@dataclass(frozen=True)
class JaccardRule:
    """Settings that determine when two documents are linked as near-duplicates.

    Attributes:
        shingle_words: Words per shingle. Text is split on ASCII whitespace and A-Z is lowercased.
        threshold: Minimum Jaccard similarity, compared using exact arithmetic.
        piece_shingles: Target size of an anchor piece. Limits task size without affecting results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    piece_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie above 0, up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(_MAX_THRESHOLD_DENOMINATOR)

    @property
    def least_overlap(self) -> Column:
        """Minimum overlap that a set of size ``n_shingles`` must have with any match."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return expr(f"({numerator} * n_shingles + {denominator - 1}) div {denominator}")


def _texts(docs: DataFrame) -> DataFrame:
    """Select texts with a ``text_key`` hash to distinguish rows with duplicate or null ids."""
    return select_text_rows(docs, "doc_id", xxhash64("text").alias("text_key"))


def _first_row() -> Column:
    return F.min(struct(isnull("doc_id"), *_ROW_KEY)).alias("first")


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with a node id, its row count and its first document."""
    sets = doc_sets.filter("n_shingles > 0").groupBy(*_DIGEST_COLUMNS, "n_shingles")
    sets = sets.agg(count("*").alias("copies"), _first_row())
    node = monotonically_increasing_id().alias("node")
    return checkpoint_to_storage(
        sets.select("*", "first.doc_id", "first.text_key", node).drop("first")
    )


def _filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, rule: JaccardRule
) -> DataFrame:
    total_shingles = (
        sets.select(F.sum(col("n_shingles") * col("copies"))).first()[0] or 0
    )
    private_counts = count_private_shingles(
        _texts(docs), rule.shingle_words, total_shingles
    )
    max_overlap = col("n_shingles") - zeroifnull("private")
    candidates = lookup(sets, private_counts, "set_key").filter(
        max_overlap >= rule.least_overlap
    )
    return checkpoint_to_storage(
        candidates.select("node", "n_shingles", "copies", *_ROW_KEY)
    )


def _build_ordered_sets(
    docs: DataFrame, candidates: DataFrame, rule: JaccardRule
) -> DataFrame:
    """Encode each set's shared shingles as sorted ``tokens``, with frequency in the high bits."""
    candidate_keys = broadcast_if_small(candidates.select("node", *_ROW_KEY))
    texts = lookup(_texts(docs), candidate_keys, _ROW_KEY, "inner", nulls_match=True)
    texts = checkpoint_to_storage(texts.select("node", "text").dropDuplicates(["node"]))
    hashes = extract_shingles("text", rule.shingle_words)
    shingles = texts.select("node", explode(hashes).alias("hash"))
    shared_shingles = checkpoint_to_storage(
        shingles.groupBy("hash").count().filter(col("count") > 1)
    )
    frequency_bits = shiftleft(
        least(floor(2 * log2("count")), lit(63)) - 32, _HASH_BITS
    )
    token = frequency_bits.bitwiseOR(shiftrightunsigned("hash", 64 - _HASH_BITS))
    tokens = lookup(shingles, shared_shingles, "hash", "inner").groupBy("node")
    tokens = tokens.agg(sort_array(collect_list(token)).alias("tokens"))
    ordered_sets = tokens.join(candidates.drop(*_ROW_KEY), "node")
    return checkpoint_to_storage(
        ordered_sets.filter(size("tokens") >= rule.least_overlap)
    )


def _assign_anchors(ordered_sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """Assign each set to its home ``anchor`` (``lives`` is true) and to the anchors it probes."""
    prefix = F.slice("tokens", 1, (size("tokens") - rule.least_overlap + 1).cast("int"))
    # Estimate cost as the token count plus a fixed per-set overhead.
    load = (size("tokens") + 50).alias("load")
    postings = checkpoint_to_storage(
        ordered_sets.select("node", load, explode(prefix).alias("token"))
    )
    shared_tokens = postings.groupBy("token").count().filter(col("count") > 1)
    most_frequent = F.max(struct("count", "token")).over(Window.partitionBy("node"))
    postings = lookup(postings, shared_tokens, "token", "inner")
    postings = checkpoint_to_storage(
        postings.withColumn("home", most_frequent["token"]).drop("count")
    )
    token_anchors = postings.select("token", col("home").alias("anchor")).distinct()
    assignments = lookup(postings, token_anchors, "token", "inner").filter(
        col("anchor") <= col("home")
    )
    is_home = (col("anchor") == col("home")).alias("lives")
    assignments = checkpoint_to_storage(
        assignments.select("node", "load", "anchor", is_home).distinct()
    )
    return assignments.withColumn("in_core", lit(False))


def _assign_cells(stays: DataFrame, rule: JaccardRule) -> DataFrame:
    """Expand anchor assignments into cells (piece pairs), marking sets ``stored`` in the trie.

    An anchor's pieces are ordered: core sets, other home sets, then probe sets. Each piece of home
    sets is joined with itself and with every later piece, unless both belong to the core.
    """

    def count_pieces(condition: Column, name: str) -> Column:
        load = F.sum(when(condition, col("load")).otherwise(0))
        return ceil(load / rule.piece_shingles).alias(name)

    is_home, in_core, piece = map(col, ("lives", "in_core", "piece"))
    n_core, n_home, n_probe = map(col, ("cores", "homes", "guests"))
    piece_counts = (
        count_pieces(in_core, "cores"),
        count_pieces(is_home & ~in_core, "homes"),
        count_pieces(~is_home, "guests"),
    )
    anchors = stays.groupBy("anchor").agg(*piece_counts).filter(n_core + n_home > 0)
    node_hash = xxhash64("node")
    assigned_piece = (
        when(in_core, pmod(node_hash, n_core))
        .when(is_home, n_core + pmod(node_hash, n_home))
        .otherwise(n_core + n_home + pmod(node_hash, n_probe))
    )
    first_partner = when(in_core, n_core).otherwise(0)
    last_partner = n_core + n_home + when(is_home, n_probe).otherwise(0) - 1
    assignments = lookup(stays, anchors, "anchor", "inner").filter(
        first_partner <= last_partner
    )
    assignments = assignments.withColumns(
        {
            "piece": assigned_piece,
            "partner": explode(sequence(first_partner, last_partner)),
        }
    )
    return assignments.select(
        "node",
        "anchor",
        least(piece, "partner").alias("first_piece"),
        greatest(piece, "partner").alias("second_piece"),
        (piece <= col("partner")).alias("stored"),
    )


def _join_cell(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the lowest reachable node and linked document count for each matched set in a cell."""
    cell = cell.sort_by([("stored", "descending"), ("node", "ascending")])
    nodes, copies, sizes = (
        cell[name].to_numpy() for name in ("node", "copies", "n_shingles")
    )
    n_stored = int(cell["stored"].to_numpy().sum())
    components = nodes.copy()
    link_counts = np.zeros(len(cell), np.int64)
    if cell["first_piece"][0] == cell["second_piece"][0] or 0 < n_stored < len(cell):
        for index, matches in find_similar_sets(
            cell["tokens"].to_numpy(), sizes, n_stored, threshold
        ):
            link_counts[index] += copies[matches].sum()
            link_counts[matches] += copies[index]
            if (components[matches] != components[index]).any():
                merged_ids = np.unique(
                    np.append(components[matches], components[index])
                )
                components[np.isin(components, merged_ids)] = merged_ids[0]
    return pa.table(
        {"node": nodes, "reaches": components, "linked": link_counts}
    ).filter(link_counts > 0)


def _join_cells(
    cells: DataFrame, ordered_sets: DataFrame, rule: JaccardRule
) -> DataFrame:
    threshold = rule.ratio
    grouped_cells = cells.join(ordered_sets, "node").groupBy(
        "anchor", "first_piece", "second_piece"
    )
    schema = "node long, reaches long, linked long"
    return checkpoint_to_storage(
        grouped_cells.applyInArrow(lambda cell: _join_cell(cell, threshold), schema)
    )


def _find_core_cliques(home_sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """Find the home sets of each anchor that are guaranteed to form a clique.

    If ``c`` tokens occur in most home sets, two sets containing ``a`` and ``b`` of them share at
    least ``a + b - c``. Two sets are therefore linked if each matches itself under this bound.
    """
    anchor_tokens = home_sets.select(
        "anchor", "crowd", explode("tokens").alias("token")
    )
    majority_tokens = (
        anchor_tokens.groupBy("anchor", "crowd", "token")
        .count()
        .filter("2 * count > crowd")
    )
    majority_tokens = checkpoint_to_storage(
        majority_tokens.groupBy("anchor").agg(collect_list("token").alias("usual"))
    )
    overlap_bound = 2 * size(array_intersect("tokens", "usual")).cast("long") - size(
        "usual"
    )
    numerator, denominator = rule.ratio.as_integer_ratio()
    in_core = (numerator + denominator) * overlap_bound >= 2 * numerator * col(
        "n_shingles"
    )
    core_sets = lookup(home_sets, majority_tokens, "anchor", "inner").filter(in_core)
    return checkpoint_to_storage(core_sets.select("node", "anchor", "copies"))


def _count_all_links(
    stays: DataFrame, ordered_sets: DataFrame, rule: JaccardRule
) -> DataFrame:
    """Count all links, using clique size within a core and the similarity join elsewhere."""
    home_sets = stays.filter("lives")
    anchor_sizes = home_sets.groupBy("anchor").agg(
        count("*").alias("crowd"), F.sum("load").alias("all")
    )
    skewed_anchors = checkpoint_to_storage(
        anchor_sizes.filter(col("all") > rule.piece_shingles)
    )
    if skewed_anchors.isEmpty():
        return _join_cells(_assign_cells(stays, rule), ordered_sets, rule)
    core_sets = _find_core_cliques(
        lookup(home_sets, skewed_anchors, "anchor", "inner").join(ordered_sets, "node"),
        rule,
    )
    assignments = lookup(stays, core_sets, ["node", "anchor"]).withColumn(
        "in_core", isnotnull("copies")
    )
    non_core_links = _join_cells(
        _assign_cells(checkpoint_to_storage(assignments.drop("copies")), rule),
        ordered_sets,
        rule,
    )
    core_aggs = F.min("node").alias("reaches"), F.sum("copies").alias("members")
    core_links = lookup(
        core_sets, core_sets.groupBy("anchor").agg(*core_aggs), "anchor", "inner"
    )
    return non_core_links.unionByName(
        core_links.selectExpr("node", "reaches", "members - copies AS linked")
    )


def _find_connecting_links(
    stays: DataFrame, ordered_sets: DataFrame, rule: JaccardRule
) -> DataFrame:
    """Find enough links to determine the connected components.

    After joining all sets with their anchor's first piece, reassign each skewed anchor's largest
    component as probe sets, which are never compared with each other, and the rest as home sets.
    """
    cells = checkpoint_to_storage(_assign_cells(stays, rule))
    links = _join_cells(cells.filter("first_piece = 0"), ordered_sets, rule)
    skewed_anchors = cells.filter("first_piece > 0").select("anchor").distinct()
    if skewed_anchors.isEmpty():
        return links
    components = connected_components(links, "node", "reaches")
    skewed_assignments = checkpoint_to_storage(
        lookup(semi_join(stays, skewed_anchors, "anchor"), components, "node")
    )
    component_sizes = (
        filter_not_null(skewed_assignments, "component")
        .groupBy("anchor", "component")
        .count()
    )
    largest_components = last_per_key(
        component_sizes, ["anchor"], ["count", "component"]
    )
    reassigned = lookup(
        skewed_assignments, largest_components, ["anchor", "component"]
    ).withColumn("lives", isnull("count"))
    return links.unionByName(
        _join_cells(
            _assign_cells(checkpoint_to_storage(reassigned), rule), ordered_sets, rule
        )
    )


def _assign_components(
    docs: DataFrame, rule: JaccardRule, count_links: bool
) -> DataFrame:
    """Assign components. Without ``count_links``, ``n_links`` only shows whether links exist."""
    doc_sets = checkpoint_to_storage(describe_sets(_texts(docs), rule.shingle_words))
    sets = _deduplicate_sets(doc_sets)
    ordered_sets = _build_ordered_sets(
        docs, _filter_candidate_sets(docs, sets, rule), rule
    )
    find_links = _count_all_links if count_links else _find_connecting_links
    links = find_links(_assign_anchors(ordered_sets, rule), ordered_sets, rule)
    sets = lookup(sets, connected_components(links, "node", "reaches"), "node")
    sets = lookup(
        sets, links.groupBy("node").agg(F.sum("linked").alias("linked")), "node"
    )
    sets = checkpoint_to_storage(
        sets.withColumn("component", coalesce("component", "node"))
    )
    representatives = sets.groupBy("component").agg(_first_row())
    n_links = (col("copies") - 1 + zeroifnull("linked")).alias("n_links")
    sets = lookup(sets, representatives, "component", "inner").select(
        *_DIGEST_COLUMNS, "first", n_links
    )
    return lookup(doc_sets, sets, _DIGEST_COLUMNS).fillna({"n_links": 0})


def jaccard_groups(
    docs: DataFrame, rule: JaccardRule = JaccardRule(), *, count_links: bool = True
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each ``doc_id, text`` row.

    ``component_id`` is the smallest id in the document's connected component, including its own.
    ``n_links`` is the number of other rows it matches directly. Counting links requires comparing
    the non-core members of a near-duplicate cluster with all other members. Set
    ``count_links=False`` to skip that work and omit the column.

    Texts that are null or have no words get an empty set and no links. Duplicate rows are linked
    to each other and each get a result. Ids are only labels: sharing one does not link rows, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input produces an empty result.
    """
    component_id = coalesce("first.doc_id", "doc_id").alias("component_id")
    count_columns = ["n_links"] if count_links else []
    return _assign_components(docs, rule, count_links).select(
        "doc_id", "n_shingles", component_id, *count_columns
    )


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Keep one unmodified row per ``jaccard_groups`` component, choosing the smallest id."""
    is_representative = struct(*_ROW_KEY).eqNullSafe(
        struct("first.doc_id", "first.text_key")
    )
    linked_docs = _assign_components(docs, rule, count_links=False).filter(
        "n_links > 0"
    )
    keep_flags = linked_docs.groupBy(
        *_ROW_KEY, is_representative.alias("stays")
    ).count()
    keep_flags = checkpoint_to_storage(
        keep_flags.filter(~col("stays") | (col("count") > 1)).drop("count")
    )
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_key"), struct("*").alias("row")
    )
    flagged_docs = lookup(
        keyed_docs, broadcast_if_small(keep_flags), _ROW_KEY, nulls_match=True
    )
    deduplicated = flagged_docs.filter(isnull("stays"))
    if not keep_flags.filter("stays").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged_docs.filter("stays").dropDuplicates(_ROW_KEY)
        )
    return deduplicated.select("row.*")
