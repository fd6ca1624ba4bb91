"""Near-duplicate documents: an exact Jaccard join with a count-vector R-tree.

A document is its set of word shingles, and two link when the sets' Jaccard
similarity reaches a threshold.  Hashing shingles into ``GROUPS`` groups gives
each set a point, the number of shingles in each group.  Two sets share no more
than the sum over groups of the smaller count, and no more than that sum over
the upper corners of the tree nodes that hold them.  The join descends the tree
with this bound and verifies the pairs that survive on the whole sets.

In many dimensions the bound alone separates single sets well but large nodes
badly, so two exact steps come first and keep the join close to linear:

* A set that may miss m shingles of a partner has none if more than m of its
  shingles occur in no other set.  A fixed slice of the shingles' hash range
  is enough to rule out most sets.
* The rest are divided into regions, the tree's top level.  Linked sets share
  one of their m + 1 rarest shingles; sets that do, directly or through others,
  are one region.

Sets are packed into leaves in the order of region, size and counts, so a large
region spreads over many leaves and tasks.  Each inner node holds up to 16
neighbouring nodes of the level below.  The join starts from pairs of top nodes and
goes down to the leaves only where the bound allows.  A task reports which sets it connects,
one edge per set, never all pairs.  Equal sets collapse before the join.

Defined results: a NULL or empty text has no shingles and links with nothing;
a text shorter than a shingle is one shingle.  Repeated rows are linked copies.
Other columns are ignored or pass through.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.blobs import expand, expand_sorted, squeeze, squeeze_sorted
from marketlens.llm.tables import keep, keep_bucketed, packed_row, read_corpus, slices, unpacked
from marketlens.llm.words import mixed, range_cuts, shingle_hashes, word_hashes
from marketlens.operators.components import connected_components

GROUPS = 32
LEAF_SETS = 1024
LEAF_SHINGLES = 300_000
BLOCK_SHINGLES = 300_000
#: Inner levels of the tree, and the binary logarithm of a node's children.
LEVELS, NODE_BITS = 2, 4


def may_miss(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles of a set of each size a linked set can lack."""
    return sizes - -(-sizes * percent // 100)


def _set_codes(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit code for each set's content."""
    return mixed(np.array([mixed(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)).view(np.int64)


def _blocks(shingle: int, part: float):
    """Join documents into blocks: ids, set sizes, set codes, and the shingles
    whose hash lies in the lowest ``part`` of the range."""
    limit = np.uint64(min(int(part * 2.0 ** 64), (1 << 64) - 1))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, rows = TaskContext.get().partitionId() << 32, 0, []

        def closed() -> pa.RecordBatch:
            ids, texts, sets = zip(*rows, strict=True)
            low = [s[:np.searchsorted(s, limit, side="right")] for s in sets]
            values = (number, ids, texts, squeeze(np.array([len(s) for s in sets], np.int64)), squeeze(_set_codes(sets)),
                      squeeze(np.array([len(s) for s in low], np.int64)), squeeze_sorted(np.concatenate(low)))
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 4)
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)],
                                              names=["block", "ids", "texts", "sizes", "names", "lengths", "shingles"])

        for batch in slices(batches, "text"):
            for doc, text_hash, text in zip(*(batch.column(c).to_pylist() for c in ("id", "hash", "text")), strict=True):
                found = shingle_hashes(word_hashes(text), shingle)
                rows.append((doc, text_hash, found))
                held += len(found) + 1
                if held >= BLOCK_SHINGLES:
                    yield closed()
                    number, held, rows = number + 1, 0, []
        if rows:
            yield closed()
    return make


_BLOCK = "block long, ids array<long>, texts array<long>, sizes binary, names binary, lengths binary, shingles binary"


def _ask_holders(parts: int):
    """Send each hash range the shingles of a block with the sets they are in."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, names, lengths, shingles in zip(*(batch.column(c).to_pylist() for c in (
                    "block", "names", "lengths", "shingles")), strict=True):
                shingles, lengths = expand_sorted(shingles), expand(lengths)
                order = np.argsort(shingles)
                shingles, owner = shingles[order], np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)[order]
                cuts = range_cuts(shingles, parts)
                rows = [(p, block, names, squeeze_sorted(shingles[a:b]), squeeze(owner[a:b]))
                        for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.int32(), pa.int64(), *[pa.binary()] * 3))],
                    names=["part", "block", "names", "shingles", "owners"])
    return ask


def _count_holders(table: pa.Table) -> pa.Table:
    """For each shingle asked about: how many rows hold it, 1 if all of these are
    the same set, and the smallest name among its sets."""
    column = {c: table[c].to_pylist() for c in table.column_names}
    shingles = [expand_sorted(v) for v in column["shingles"]]
    names = np.concatenate([expand(n)[expand(o)] for n, o in zip(column["names"], column["owners"], strict=True)])
    joined = np.concatenate(shingles)
    order = np.argsort(joined)
    ranked, named = joined[order], names[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    runs = np.diff(np.append(starts, len(ranked)))
    least = np.minimum.reduceat(named, starts)
    count = np.where(least == np.maximum.reduceat(named, starts), 1, runs)
    back = np.empty_like(order)
    back[order] = np.repeat(np.arange(len(starts)), runs)
    cuts = np.cumsum([0, *map(len, shingles)])
    return pa.table({
        "part": pa.array(column["part"], pa.int32()), "block": pa.array(column["block"], pa.int64()),
        "counts": pa.array([squeeze(count[back[a:b]].astype(np.uint32)) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
        # Where only one set holds a shingle, nobody needs its name.
        "least": pa.array([squeeze(np.where(count > 1, least, 0)[back[a:b]]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())})


def _with_holders(blocks: DataFrame) -> DataFrame:
    """Blocks with the answers of all hash ranges."""
    parts = 2 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    answers = blocks.select("block", "names", "lengths", "shingles").mapInArrow(
        _ask_holders(parts), "part int, block long, names binary, shingles binary, owners binary",
    ).groupBy("part").applyInArrow(_count_holders, "part int, block long, counts binary, least binary")
    return blocks.join(answers.groupBy("block").agg(F.collect_list(F.struct("part", "counts", "least")).alias("answers")), "block", "left")


def _answered(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, hash, holders and smallest holder of every shingle of a block, by hash."""
    shingles, lengths = expand_sorted(row["shingles"]), expand(row["lengths"])
    order = np.argsort(shingles)  # sets that hold the same shingle got the same answer, so their order is free
    answers = sorted(row["answers"] or [], key=lambda a: a["part"])
    counts = [expand(a["counts"]) for a in answers] or [np.empty(0, np.uint32)]
    least = [expand(a["least"]) for a in answers] or [np.empty(0, np.int64)]
    return np.repeat(np.arange(len(lengths)), lengths)[order], shingles[order], np.concatenate(counts), np.concatenate(least)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _rule_out(percent: int):
    """A row per document, ``open`` unless too many shingles are its own."""
    def rule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            owner, _, counts, _ = _answered(row)
            sizes = expand(row["sizes"])
            alone = np.bincount(owner[counts == 1], minlength=len(sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(row["texts"], pa.int64()), pa.array(sizes),
                 pa.array(expand(row["names"])), pa.array((alone <= may_miss(sizes, percent)) & (sizes > 0))],
                names=["doc_id", "text_hash", "n_shingles", "code", "open"])
    return rule


def _route(percent: int):
    """Edges that join each set to the smallest holder of its rarest shingles."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            owner, shingles, counts, least = _answered(row)
            sizes, names = expand(row["sizes"]), expand(row["names"])
            order = np.lexsort((shingles, counts, owner))
            place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            use = order[(place <= np.repeat(may_miss(sizes, percent), sizes)) & (counts[order] > 1)]
            edges = np.unique(np.stack([names[owner[use]], least[use]], 1), axis=0)
            edges = edges[edges[:, 0] != edges[:, 1]]
            yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["code", "other"])
    return route


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per set of a block: its code, size, shingles and group counts."""
    for row in _rows(batches):
        sizes, shingles = expand(row["sizes"]), expand_sorted(row["shingles"])
        cuts = np.cumsum([0, *sizes])
        sets = [shingles[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(expand(row["names"])), pa.array(sizes), pa.array([s.tobytes() for s in sets], pa.binary()),
             pa.array([group_counts(s).tolist() for s in sets], pa.list_(pa.int32()))], names=["code", "size", "set", "point"])


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each group."""
    return np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def common_shingles(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes of two lists of sets."""
    found = np.zeros((len(a), len(b)), np.int64)
    both = np.intersect1d(np.concatenate(a), np.concatenate(b))
    spots = [[np.searchsorted(both, s[np.isin(s, both, assume_unique=True)]) for s in side] for side in (a, b)]
    for low in range(0, len(both), 4096):
        grid = []
        for side in spots:
            held = np.zeros((len(side), min(4096, len(both) - low)), np.float32)
            for i, at in enumerate(side):
                held[i, at[np.searchsorted(at, low):np.searchsorted(at, low + 4096)] - low] = 1
            grid.append(held)
        found += (grid[0] @ grid[1].T).astype(np.int64)
    return found


def linked_sets(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``a`` and ``b`` link: the bound over group counts rules out
    most pairs, the rest are verified."""
    size_a, size_b = (np.array([len(s) for s in side]) for side in (a, b))
    point_a, point_b = (np.array([group_counts(s) for s in side]) for side in (a, b))
    most = np.zeros((len(a), len(b)), np.int64)
    for g in range(GROUPS):
        most += np.minimum(point_a[:, g, None], point_b[None, :, g])
    total = size_a[:, None] + size_b[None, :]
    linked = (100 + percent) * most >= percent * total
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    if len(rows):
        shared = common_shingles([a[i] for i in rows], [b[i] for i in columns])
        linked[np.ix_(rows, columns)] &= (100 + percent) * shared >= percent * total[np.ix_(rows, columns)]
    return linked


def _reached(linked: np.ndarray) -> np.ndarray:
    """Smallest index each index reaches in a symmetric link matrix."""
    root, n = np.arange(len(linked)), len(linked)
    while True:
        new = np.minimum(root, np.where(linked, root[None, :], n).min(1, initial=n))
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _leaves(percent: int):
    """Pack sets that arrive in tree order into leaves and join each leaf within."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, leaf = TaskContext.get().partitionId() << 32, 0, []

        def closed() -> tuple:
            codes, sets = np.array([r[1] for r in leaf]), [r[2] for r in leaf]
            root = _reached(linked_sets(sets, sets, percent)) if len(sets) > 1 else np.zeros(1, int)
            top = np.max([group_counts(s) for s in sets], 0)
            sizes = np.array([len(s) for s in sets])
            return (leaf[0][0], number, int(sizes.min()), int(sizes.max()), top.tolist(), codes.tolist(), codes[root].tolist(),
                    squeeze(sizes), squeeze(np.concatenate(sets)))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=[
                "region", "leaf", "smallest", "largest", "top", "codes", "roots", "sizes", "sets"])

        for batch in batches:
            done = []
            for region, code, values in zip(*(batch.column(c).to_pylist() for c in ("region", "code", "set")), strict=True):
                values = np.frombuffer(values, np.uint64)
                if leaf and (region != leaf[0][0] or len(leaf) == LEAF_SETS or held + len(values) > LEAF_SHINGLES):
                    done.append(closed())
                    number, held, leaf = number + 1, 0, []
                leaf.append((region, code, values))
                held += len(values)
            if done:
                yield batch_of(done)
        if leaf:
            yield batch_of([closed()])
    return pack


def _join_leaves(percent: int):
    """Connect the sets of two leaves: one edge for each pair of groups joined."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            sides, roots = [], []
            for side in ("a", "b"):
                cuts, flat = np.cumsum([0, *expand(row[side]["sizes"])]), expand(row[side]["sets"])
                sides.append([flat[x:y] for x, y in zip(cuts, cuts[1:], strict=False)])
                roots.append(np.array(row[side]["roots"]))
            at = np.argwhere(linked_sets(*sides, percent))
            if len(at):
                edges = np.unique(np.stack([roots[0][at[:, 0]], roots[1][at[:, 1]]], 1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["code", "root"])
    return join


def _tree_level(leaves: DataFrame, level: int) -> DataFrame:
    """The nodes so many levels above the leaves: range of sizes and upper corner."""
    return leaves.groupBy("region", F.shiftright("leaf", NODE_BITS * level).alias("node")).agg(
        F.min("smallest").alias("smallest"), F.max("largest").alias("largest"), F.array(*[F.max(F.col("top")[g]) for g in range(GROUPS)]).alias("top"))


def _leaf_pairs(leaves: DataFrame, percent: int, levels: int = LEVELS) -> DataFrame:
    """Pairs of leaves of a region that can hold linked sets, by their sizes and
    by the sum of the smaller upper corners.  Only children of pairs of nodes that
    pass are paired."""
    most = F.aggregate(F.zip_with("a_top", "b_top", lambda a, b: F.least(a, b)), F.lit(0).cast("long"), lambda s, v: s + v)
    near = ((F.col("a_largest") * 100 >= F.col("b_smallest") * percent) & (F.col("b_largest") * 100 >= F.col("a_smallest") * percent)
            & (most * (100 + percent) >= (F.col("a_smallest") + F.col("b_smallest")) * percent))
    corners, pairs = leaves.select("region", "leaf", "smallest", "largest", "top"), None
    for level in range(levels, -1, -1):
        nodes = _tree_level(corners, level)

        def side(name: str) -> DataFrame:
            above = F.col("region") if pairs is None else F.shiftright("node", NODE_BITS)
            return nodes.select("region", above.alias(f"{name}_above"), *[F.col(c).alias(f"{name}_{c}") for c in ("node", "smallest", "largest", "top")])

        if pairs is None:
            both = side("a").join(side("b"), "region")
        else:
            both = pairs.join(side("a"), ["region", "a_above"]).join(side("b"), ["region", "b_above"])
        # A node is paired with itself, except for leaves, which are joined within already.
        order = F.col("a_node") < F.col("b_node") if level == 0 else F.col("a_node") <= F.col("b_node")
        pairs = both.where(order & near).select("region", F.col("a_node").alias("a_above"), F.col("b_node").alias("b_above"))
    return pairs.select(F.col("a_above").alias("a_leaf"), F.col("b_above").alias("b_leaf"))


def link_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: (doc_id, text_hash, n_shingles, component), where
    ``component`` names the documents that links connect; NULL without shingles.
    Two documents link if 100 * intersection >= percent * union."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    blocks = keep_bucketed(rows.mapInArrow(_blocks(shingle, min(1.0, 2 - percent / 50)), _BLOCK), "block", "near-blocks")
    found = keep(_with_holders(blocks).mapInArrow(
        _rule_out(percent), "doc_id long, text_hash long, n_shingles long, code long, open boolean"), "near-sets")

    # One document of each set that may have partners gives its text again.
    chosen = found.where("open").groupBy("code").agg(F.min(F.struct("text_hash", "doc_id")).alias("at")).select(
        F.col("at.text_hash").alias("h"), F.col("at.doc_id").alias("i"))
    again = rows.join(chosen, (F.col("hash") == F.col("h")) & F.col("id").eqNullSafe(F.col("i")), "left_semi")
    sets = keep_bucketed(again.mapInArrow(_blocks(shingle, 1.0), _BLOCK), "block", "near-open")
    edges = _with_holders(sets).mapInArrow(_route(percent), "code long, other long")
    regions = connected_components(edges, "code", "other")

    points = sets.mapInArrow(_points, "code long, size long, set binary, point array<int>")
    placed = points.join(regions.withColumnsRenamed({"node": "code", "component": "region"}), "code")
    leaves = keep(placed.repartitionByRange(parts, "region", "size", "point", "code").sortWithinPartitions(
        "region", "size", "point", "code").select("region", "code", "set").mapInArrow(
        _leaves(percent), "region long, leaf long, smallest long, largest long, top array<int>, codes array<long>, "
                          "roots array<long>, sizes binary, sets binary"), "near-leaves")
    body = F.struct("roots", "sizes", "sets")
    pairs = (_leaf_pairs(leaves, percent)
             .join(leaves.select(F.col("leaf").alias("a_leaf"), body.alias("a")), "a_leaf")
             .join(leaves.select(F.col("leaf").alias("b_leaf"), body.alias("b")), "b_leaf")
             .repartition(parts, F.xxhash64("a_leaf", "b_leaf")).select("a", "b"))
    within = leaves.select(F.explode(F.arrays_zip("codes", "roots")).alias("e")).select(
        F.col("e.codes").alias("code"), F.col("e.roots").alias("root")).where("code != root")
    links = within.unionByName(pairs.mapInArrow(_join_leaves(percent), "code long, root long"))
    joined = connected_components(links, "code", "root").withColumnsRenamed({"node": "code"})
    return found.join(joined, "code", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "code")).alias("component"))


def near_copy_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id that links reach."""
    linked = keep(link_documents(docs, shingle, percent), "near-links")
    least = linked.groupBy("component").agg(F.min("doc_id").alias("least"))
    return linked.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def drop_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest id of each group of linked documents, columns
    unchanged.  Documents without words stay."""
    linked = keep(link_documents(docs, shingle, percent), "near-links")
    first = linked.where("component IS NOT NULL").groupBy("component").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("at")).select("at.doc_id", "at.text_hash")
    stay = first.unionByName(linked.where("component IS NULL").select("doc_id", "text_hash").distinct()).select(
        F.col("doc_id").alias("i"), F.col("text_hash").alias("h"))
    rows = docs.select(packed_row(docs).alias("row"), F.xxhash64("text").alias("hash"), F.col("doc_id").cast("long").alias("id"))
    kept = rows.join(stay, (F.col("hash") == F.col("h")) & F.col("id").eqNullSafe(F.col("i")), "left_semi")
    return kept.dropDuplicates(["hash", "id"]).select(*unpacked(docs.columns))


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    return near_copy_groups(read_corpus(spark, data_dir, "documents"), shingle=3, percent=90)
