"""Near-duplicate vectors by an exact metric range join.

Vectors link when their labels are equal and their cosine reaches a threshold.
On the unit sphere that is a distance of at most ``reach``.  Pivots, a sample of
the vectors, divide each label into cells: a vector lives in the cell of its
nearest pivot p.  By the triangle inequality a vector within ``reach`` of the
cell of another pivot q has d(x, q) - d(x, p) <= 2 * reach, so copying each
vector to the cells for which this holds puts every pair into the home cell of
each partner.  The bound is sharpened by the distance to the plane between p
and q.  One of the two cells is enough, so of any two cells only one takes copies
from the other, in turns that give each cell the same share.

Cells then join independently.  A task holds the vectors at home in a cell, a few
thousand, and reads the copies past them as a sorted stream, so each copy travels
once.  A cell with more vectors than that is cut into shares, each with its own stream.

Equal vectors collapse before the join and count with their number.  A task
reports links per vector and one edge per vector it connects, never pairs.

Defined results: vectors that are NULL, zero, or hold NULL or non-finite
components, and those without a label, link with nothing and form their own
component.  Vectors of different lengths do not link.  Repeated rows are linked
copies.  Other columns are ignored.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import keep, read_corpus, single_rows
from marketlens.operators.components import connected_components

SLACK = 1e-9


def pivot_cells(x: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each unit vector, and the matrix of the cells it enters."""
    near = x @ pivots.T
    home = near.argmax(1)
    best = near[np.arange(len(x)), home]
    far, close = np.sqrt(np.maximum(0, 2 - 2 * near)), np.sqrt(np.maximum(0, 2 - 2 * best))
    apart = np.sqrt(np.maximum(0, 2 - 2 * (pivots @ pivots.T)))[home]
    enters = (far - close[:, None] <= 2 * reach + SLACK) & (best[:, None] - near <= reach * apart + SLACK)
    enters[np.arange(len(x)), home] = True
    return home, enters


def takes_copies(home: np.ndarray, cells: int) -> np.ndarray:
    """Which cells take copies of vectors from each home cell: the home cell itself,
    and of any two cells exactly one from the other."""
    cell = np.arange(cells)
    turn = (home[:, None] - cell) % cells
    return (2 * turn < cells) | ((2 * turn == cells) & (cell < home[:, None]))


def merged(group: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Groups of rows, each named by its smallest row, after the columns of a
    link matrix have joined the rows they link with."""
    rows = len(group)
    while True:
        column = np.where(linked, group[:, None], rows).min(0, initial=rows)
        least = np.minimum(group, np.where(linked, column[None, :], rows).min(1, initial=rows))
        name = np.arange(rows)
        np.minimum.at(name, group, least)
        new = name[group]
        if (new == group).all():
            return group
        group = new


class _Share:
    """Vectors at home in a cell, with the links and groups found so far."""

    def __init__(self, threshold: float, blocks: list[tuple]):
        self.threshold = threshold
        self.nodes, self.copies, self.x = (np.concatenate(part) for part in zip(*blocks, strict=True))
        # Inside the share each vector meets itself, which is no link.
        self.links, self.group = -self.copies, np.arange(len(self.nodes))
        for block in blocks:
            self.compare(*block, inside=True)

    def compare(self, nodes: np.ndarray, copies: np.ndarray, x: np.ndarray, inside: bool = False) -> tuple:
        """Link a block with the share; the block's own links are returned unless
        it is ``inside`` the share, whose rows then count them."""
        linked = self.x @ x.T >= self.threshold
        if inside:
            linked |= self.nodes[:, None] == nodes
        rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        linked = linked[np.ix_(rows, columns)]
        self.links[rows] += linked @ copies[columns]
        if len(rows):
            _, group = np.unique(self.group[rows], return_inverse=True)
            first = np.full(group.max() + 1, len(rows))
            np.minimum.at(first, group, np.arange(len(rows)))
            joined = merged(first[group], linked)
            name = np.arange(len(self.group))
            name[self.group[rows]] = self.group[rows][joined]
            self.group = name[self.group]
        if inside or not len(rows):
            return ()
        return nodes[columns], self.copies[rows] @ linked, self.nodes[rows[linked.argmax(0)]]

    def result(self) -> tuple:
        use = self.links > 0
        return self.nodes[use], self.links[use], self.nodes[self.group[use]]


def link_vectors(vectors: DataFrame, threshold: float = 0.98, cell_rows: int = 2000, max_pivots: int = 2048,
                 share_rows: int = 4096) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for ``vectors`` (vec_id, embedding, label).
    A task holds about ``share_rows`` vectors of a cell at a time."""
    spark = vectors.sparkSession
    reach = float(np.sqrt(2 - 2 * threshold))
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
        & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", "embedding", "label", sound.alias("sound"))
    groups = keep(rows.where("sound").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"),
    ).withColumn("node", F.monotonically_increasing_id()), "vector-groups")

    count = groups.count()
    # At most max_pivots vectors come to the driver and go to the tasks.
    chosen = groups.orderBy(F.xxhash64("embedding", "label"), "node").limit(
        min(max_pivots, -(-count // cell_rows))).select("label", "embedding").collect()
    pivots: dict[tuple, list] = {}
    for label, vector in chosen:
        vector = np.array(vector, float)
        pivots.setdefault((label, len(vector)), []).append(vector / np.linalg.norm(vector))
    pivots = {k: np.array(v) for k, v in pivots.items()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of vectors for each cell: those at home and those that only enter."""
        for batch in batches:
            labels, sizes = np.array(batch.column("label")), np.array([len(v) for v in batch.column("embedding")])
            flat, ends = np.array(batch.column("embedding").flatten(), float), np.cumsum(sizes)
            node, copies = np.array(batch.column("node")), np.array(batch.column("copies"))
            out = []
            for label, size in sorted(set(zip(labels.tolist(), sizes.tolist(), strict=True))):
                at = np.flatnonzero((labels == label) & (sizes == size))
                x = flat[(ends[at] - size)[:, None] + np.arange(size)]
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                own = pivots.get((label, size))
                home, enters = (np.zeros(len(at), int), np.ones((len(at), 1), bool)) if own is None else pivot_cells(x, own, reach)
                enters &= takes_copies(home, enters.shape[1])
                for cell in np.flatnonzero(enters.any(0)).tolist():
                    for here in (True, False):
                        pick = np.flatnonzero(enters[:, cell] & ((home == cell) == here))
                        for part in (pick[i:i + 512] for i in range(0, len(pick), 512)):
                            out.append((label, size, cell, here, node[at[part]].tobytes(), copies[at[part]].tobytes(),
                                        x[part].tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                        pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
                    names=["label", "size", "cell", "home", "nodes", "copies", "x"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            rows = [r for r in rows if len(r) and len(r[0])]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(v)) for v in zip(*rows, strict=True)], names=["node", "links", "root"])

        key, own, share = None, [], None
        for row in single_rows(batches):
            block = (np.frombuffer(row["nodes"], np.int64), np.frombuffer(row["copies"], np.int64),
                     np.frombuffer(row["x"]).reshape(-1, row["size"]))
            here = (row["label"], row["size"], row["cell"], row["share"])
            if here != key:
                if own:
                    yield from found([(share or _Share(threshold, own)).result()])
                key, own, share = here, [], None
            if not row["passing"]:
                own.append(block)
            elif own:
                share = share or _Share(threshold, own)
                yield from found([share.compare(*block)])
        if own:
            yield from found([(share or _Share(threshold, own)).result()])

    blocks = keep(groups.select(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"),
                                "node", "copies").mapInArrow(
        deal, "label long, size int, cell int, home boolean, nodes binary, copies binary, x binary"), "vector-cells")
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cell = ["label", "size", "cell"]
    # A row per cell that is anyone's home.
    shares = keep(blocks.where("home").groupBy(cell).agg(
        F.ceil(F.sum(F.octet_length("nodes")) / (8 * share_rows)).cast("int").alias("shares")), "vector-shares")
    # A block at home belongs to one share and passes those before it; a copy passes all.
    last = F.when(F.col("home"), F.pmod(F.xxhash64("nodes"), "shares")).otherwise(F.col("shares") - 1).cast("int")
    routed = blocks.join(shares, cell).withColumn("last", last).withColumn("share", F.explode(F.sequence(F.lit(0), "last"))).select(
        *cell, "share", (~F.col("home") | (F.col("share") < F.col("last"))).alias("passing"), "nodes", "copies", "x")
    found = keep(routed.repartition(parallel, *cell, "share").sortWithinPartitions(*cell, "share", "passing").mapInArrow(
        compare, "node long, links long, root long"), "vector-links")

    components = connected_components(found.select("node", "root"), "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = keep(groups.join(links, "node", "left").join(components, "node", "left")
                 .withColumn("component", F.coalesce("component", "node")), "vector-components")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = named.join(least, "component").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"), "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = rows.where("sound").join(classes, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")))
    alone = rows.where(~F.col("sound")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings of equal label whose cosine is 0.98 or more."""
    return link_vectors(read_corpus(spark, data_dir, "embeddings"))
