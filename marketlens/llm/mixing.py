"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words.  Every document of a source should
then be taken ``target / source size`` times on average, which is rarely a whole
number.  Pivotal rounding makes it whole without missing the target: two
documents with fractional copies exchange words, at random and without bias,
until one of them is whole; the other meets the next document.  Documents meet
in small groups.  What each group leaves over, one document at most, goes to the
next level of a reduction tree, until one fractional document per source is
left, which is rounded to the nearer whole number.

Everything is DataFrame expressions.  Groups hold about ``fan_in`` documents
whatever the size of a source, and random draws are hashes of the documents, so
a rerun gives the same mix.

Defined results: sizes are word counts, 0 for a NULL text; documents without
words are taken as often as the others, which adds nothing, and those of a source
without any words are not taken.  NULL is a source of its own.  Rows that repeat id, source and text form one unit: its whole copies
are spread over the rows, which differ by one at most.  Other columns are
ignored or pass through.  An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import keep, packed_row, read_corpus, unpacked

WORD = r"[^\x20\x09-\x0D]+"
FAN_IN = 48


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code point order, NULL last, take the weights in turn and share
    all words by weight.  A target stops at ``most`` times its source; the rest
    is shared among the others by weight.  The windows run over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * F.lit(float(most))
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("weight", F.element_at(table, (place % len(weights) + 1).cast("int")))
              .withColumn("limit", limit).withColumn("total", F.sum("source_size").over(Window.partitionBy())))
    order = Window.orderBy((F.col("limit") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = ranked.withColumns({"level": (F.col("total") - before) / rest, "turn": F.row_number().over(order)})
    # From the first source that can take its share on, all can: its level is everyone's.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("turn", "level"))).over(
        Window.partitionBy())["level"]
    return shared.select("source", "source_size", F.least(
        F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def _draw(*of: Column) -> Column:
    """A number in [0, 1) that depends on the arguments alone."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def _meet(state: Column, new: Column) -> Column:
    """The open document of a group meets the next one.

    ``open`` and ``new`` have a share between 0 and 1 and a size in words.  One
    takes words from the other until a share is 0 or 1; that document is done.
    """
    old = state["open"]
    gain = F.least((1 - old["share"]) * old["size"], new["share"] * new["size"])
    loss = F.least(old["share"] * old["size"], (1 - new["share"]) * new["size"])
    moved = F.when(new["draw"] * (gain + loss) < loss, gain).otherwise(-loss)
    full = F.lit(1e-9)

    def settled(item: Column, words: Column) -> Column:
        share = item["share"] + words / item["size"]
        share = F.when(share < full, F.lit(0.0)).when(share > 1 - full, F.lit(1.0)).otherwise(share)
        return F.struct(item["order"].alias("order"), item["unit"].alias("unit"), share.alias("share"),
                        item["size"].alias("size"), item["draw"].alias("draw"))

    return F.transform(F.array(F.struct(settled(old, moved).alias("a"), settled(new, -moved).alias("b"))), lambda p: F.struct(
        F.when(p["a"]["share"].isin(0.0, 1.0), p["b"]).otherwise(p["a"]).alias("open"),
        F.concat(state["done"], F.array(
            F.when(p["a"]["share"].isin(0.0, 1.0), p["a"]).otherwise(p["b"]))).alias("done")))[0]


def _round_level(items: DataFrame, level: int) -> DataFrame:
    """Let the items of every (source, node) meet: (source, node, open, done)."""
    item = F.struct(F.xxhash64("unit", F.lit(level)).alias("order"), "unit", "share", F.col("size").cast("double").alias("size"),
                    _draw(F.col("unit"), F.lit(level), F.lit("meet")).alias("draw"))
    return (items.groupBy("source", "node").agg(F.sort_array(F.collect_list(item)).alias("items"))
            .withColumn("start", F.struct(F.col("items")[0].alias("open"), F.slice("items", 1, 0).alias("done")))
            .select("source", "node", F.aggregate(F.slice("items", 2, 1 << 30), F.col("start"), _meet).alias("end"))
            .select("source", "node", "end.open", "end.done"))


def round_shares(units: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """(unit, up): whether each unit's fraction rounds up.

    ``units`` has (source, unit, share, size), with shares strictly between 0
    and 1 and sizes above 0.  The words taken of a source, the sum of share
    times size, change by less than one document.
    """
    counted = units.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    most = counted.agg(F.max("rows")).first()[0] or 0
    nodes = F.ceil(F.col("rows") / fan_in)
    counted = counted.withColumnRenamed("source", "of")
    items = units.join(counted, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "unit", "share", "size", F.pmod(F.xxhash64("unit", F.lit("node")), nodes).alias("node"))
    done, level, width = [], 0, -(-most // fan_in)
    while True:
        ended = keep(_round_level(items, level), "mix-level")
        done.append(ended.select(F.explode("done").alias("u")).select("u.unit", (F.col("u.share") == 1.0).alias("up")))
        if width <= 1:
            break
        level, width = level + 1, -(-width // fan_in)
        left = F.col("open.share")
        done.append(ended.where(left.isin(0.0, 1.0)).select("open.unit", (left == 1.0).alias("up")))
        items = ended.where(~left.isin(0.0, 1.0)).select(
            "source", "open.unit", left.alias("share"), "open.size", F.floor(F.col("node") / fan_in).alias("node"))
    done.append(ended.select("open.unit", (F.col("open.share") >= 0.5).alias("up")))
    return reduce(DataFrame.unionByName, done)


def document_copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """One row per unit of equal (doc_id, source, text): its number of ``rows``,
    their ``size``, the ``source_size`` and ``target``, the whole ``copies`` that
    each row gets, and how many rows get one ``more``."""
    slim = keep(docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).groupBy("doc_id", "source", "text_hash", "size").agg(F.count(F.lit(1)).alias("rows")), "mix-sizes")
    sizes = slim.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    # One row per source: Spark broadcasts it if it is small.
    targets = keep(source_targets(sizes, weights, most), "mix-targets").withColumnRenamed("source", "of")
    # A source without words has nothing to give: its documents are taken no time.
    wanted = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), F.try_divide("target", "source_size"))).otherwise(0.0)
    units = slim.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumns({
        "unit": F.struct("doc_id", "source", "text_hash"),
        "copies": F.coalesce(F.floor(wanted + 1e-9), F.lit(0)),
    }).withColumn("extra", F.greatest(F.lit(0.0), F.coalesce(wanted - F.col("copies"), F.lit(0.0)) * F.col("rows")))
    units = units.withColumn("whole", F.floor(F.col("extra") + 1e-9)).withColumn("share", F.col("extra") - F.col("whole"))
    open_units = (F.col("share") > 1e-9) & (F.col("size") > 0)
    ups = round_shares(units.where(open_units).select("source", "unit", "share", "size"))
    ups = ups.select(F.xxhash64("unit").alias("h"), F.col("unit.doc_id").alias("i"), F.col("unit.source").alias("s"),
                     F.col("unit.text_hash").alias("t"), "up")
    same = ((F.xxhash64("unit") == F.col("h")) & F.col("doc_id").eqNullSafe(F.col("i"))
            & F.col("source").eqNullSafe(F.col("s")) & (F.col("text_hash") == F.col("t")))
    return units.join(ups, same, "left").select(
        "doc_id", "source", "text_hash", "rows", "size", "source_size", "target", "copies",
        (F.col("whole") + F.coalesce(F.col("up"), F.lit(False)).cast("long")).alias("more"))


def _each_row(units: DataFrame, per_step: int = 10_000) -> DataFrame:
    """Repeat each unit once per row it stands for, numbered from 0 as ``place``."""
    steps = F.sequence(F.lit(0), F.floor((F.col("rows") - 1) / per_step))
    end = F.least(F.col("rows"), (F.col("step") + 1) * per_step) - 1
    return units.withColumn("step", F.explode(steps)).withColumn(
        "place", F.explode(F.sequence(F.col("step") * per_step, end)))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it."""
    units = document_copies(docs, weights, most).select(
        F.col("doc_id").alias("i"), F.col("source").alias("s"), F.col("text_hash").alias("t"), "copies", "more", "rows")
    rows = docs.select(packed_row(docs).alias("row"), F.xxhash64("text").alias("hash"), "doc_id", "source")
    joined = rows.join(units, (F.col("hash") == F.col("t")) & F.col("doc_id").eqNullSafe(F.col("i"))
                       & F.col("source").eqNullSafe(F.col("s")))
    # Only units of several rows, of which some get one more, need their rows numbered.
    part = (F.col("more") > 0) & (F.col("more") < F.col("rows"))
    place = F.row_number().over(Window.partitionBy("t", "i", "s").orderBy("t"))
    whole = joined.where(~part).select("row", (F.col("copies") + (F.col("more") > 0).cast("long")).alias("n"))
    split = joined.where(part).select("row", (F.col("copies") + (place <= F.col("more")).cast("long")).alias("n"))
    return (whole.unionByName(split).where("n > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
            .select(*unpacked(docs.columns)))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to source weights 5, 2 and 1, in turn, and report what is taken of each."""
    units = document_copies(read_corpus(spark, data_dir, "documents"))
    return _each_row(units).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("size") * (F.col("copies") + (F.col("place") < F.col("more")).cast("long"))).alias("taken"))
