"""A Katz backoff model of word runs, trained and evaluated at corpus scale.

The probability of a word after the ``order - 1`` words before it is its
discounted share of the runs counted in training; for a run not seen it is the
probability after one word less, times the longer context's backoff weight, and
so on down to the word alone.  Good-Turing discounts take mass from runs and
words seen up to ``RARE`` times.  Backoff weights are computed from the exact
mass left over, so the probabilities after any context sum to 1 over the training
vocabulary and one unknown word.

Counts live in one table for words and one for each length of runs, partitioned
by hashes.  Texts are cut into blocks of about half a million tokens.  A block
sends each partition its distinct entries with their training counts as compact
arrays; the partition adds them up over all blocks and answers with totals.  So
no token ever is a row of its own, and frequent words cost one entry per block.
Runs are dealt by their context, the words before the last, except that runs
after very frequent contexts are spread over all partitions, each of which
answers with its part of that context's sums.  How often a context occurs is
known from the shorter runs, and its other sums are sent only to blocks that
back off from it.

Defined results: a NULL text counts as empty and has one token, its end.
Repeated rows count and are scored each on its own.  With an empty training set
every token is unknown, with probability 1.  Other columns are ignored.  An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.blobs import expand, expand_sorted, squeeze, squeeze_sorted
from marketlens.llm.tables import id_fold, keep, keep_bucketed, read_corpus, slices
from marketlens.llm.words import mixed, range_cuts, word_hashes

RARE = 5
BLOCK_TOKENS = 500_000
END = np.uint64(0)


def discounts(seen: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 0 to RARE + 1, from ``seen[r - 1]``
    entries that occur r times; frequent entries keep factor 1.  Where these
    counts are too few to give factors between 0 and 1, absolute discounting."""
    seen, r = np.asarray(seen, float), np.arange(1, RARE + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        far = (RARE + 1) * seen[RARE] / seen[0]
        factor = ((r + 1) * seen[1:] / (r * seen[:-1]) - far) / (1 - far)
        less = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] and seen[1] else 0.5
    if not ((factor > 0) & (factor < 1)).all():
        factor = (r - less) / r
    return np.concatenate([[0.0], factor, [1.0]])


def unseen(rare: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Occurrences that discounts take from entries, of which ``rare`` has the
    number that occur 1 to RARE times.  If there are none, one more occurrence
    is set aside."""
    taken = (rare * np.arange(1, RARE + 1) * (1 - factor[1:RARE + 1])).sum(-1)
    return np.where(taken == 0, 1, taken)


def discounted(counts: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return factor[np.minimum(counts, RARE + 1)] * counts


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join texts into blocks: distinct word hashes, their training counts, and
    every token as an index into them."""
    number, ids, held, texts, size = TaskContext.get().partitionId() << 32, [], [], [], 0

    def closed() -> pa.RecordBatch:
        lengths = np.array([len(t) for t in texts], np.uint32)
        words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        learned = np.bincount(tokens[np.repeat(~np.array(held), lengths)], minlength=len(words))
        values = (number, ids, held, squeeze(lengths), squeeze_sorted(words), squeeze(learned.astype(np.uint32)),
                  squeeze(tokens.astype(np.uint32)))
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), *[pa.binary()] * 4)
        return pa.RecordBatch.from_arrays(
            [pa.array([v], k) for v, k in zip(values, kinds, strict=True)],
            names=["block", "ids", "held", "lengths", "words", "learned", "tokens"])

    for batch in slices(batches, "text"):
        for doc, out, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "held", "text")), strict=True):
            ids.append(doc)
            held.append(out)
            texts.append(np.append(word_hashes(text), END))
            size += len(texts[-1])
            if size >= BLOCK_TOKENS:
                yield closed()
                number, ids, held, texts, size = number + 1, [], [], [], 0
    if ids:
        yield closed()


def _ask_words(parts: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, learned in zip(*(batch.column(c).to_pylist() for c in ("block", "words", "learned")), strict=True):
                words, learned = expand_sorted(words), expand(learned)
                cuts = range_cuts(words, parts)
                rows = [(p, block, squeeze_sorted(words[a:b]), squeeze(learned[a:b]))
                        for p, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
                yield _batch(rows, ("part", "block", "words", "learned"))
    return ask


def _batch(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    kinds = [pa.int32() if n == "part" else pa.int64() if n == "block" else pa.list_(pa.int64()) if n == "stats" else pa.binary()
             for n in names]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=list(names))


def _spectrum(counts: np.ndarray) -> list[int]:
    """How many entries occur 1 to RARE + 1 times."""
    return np.bincount(np.minimum(counts, RARE + 2), minlength=RARE + 3)[1:RARE + 2].tolist()


def _count_words(table: pa.Table) -> pa.Table:
    """Total training counts of a partition's words, answered to each block."""
    asked = [expand_sorted(v) for v in table["words"].to_pylist()]
    words, place = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(place, np.concatenate([expand(v) for v in table["learned"].to_pylist()])).astype(np.int64)
    cuts, part = np.cumsum([0, *map(len, asked)]), table["part"][0].as_py()
    stats = [len(words), int((counts > 0).sum()), *_spectrum(counts)]
    return pa.Table.from_batches([_batch([
        (part, block, squeeze(place[a:b].astype(np.uint64)), squeeze(counts[place[a:b]]), None if a else stats)
        for block, a, b in zip(table["block"].to_pylist(), cuts, cuts[1:], strict=False)
    ], ("part", "block", "places", "counts", "stats"))])


def _places(numbers: np.ndarray) -> np.ndarray:
    """A place of each number from 0 to the largest, all of which occur."""
    at = np.empty(numbers.max() + 1, np.int64)
    at[numbers] = np.arange(len(numbers))
    return at


class _Block:
    """A block's tokens as places in its sorted words, with what is known of the
    run that ends at each token: at first of the token alone."""

    def __init__(self, row: dict, offsets: np.ndarray):
        answers = sorted(row["answers_1"], key=lambda a: a["part"])
        # Ids ascend with the words' hashes, as the words of the block do.
        self.ids = np.concatenate([expand(a["places"]) + offsets[a["part"]] for a in answers])
        self.known = np.concatenate([expand(a["counts"]) for a in answers])
        self.lengths, self.held = expand(row["lengths"]), np.array(row["held"])
        self.tokens = expand(row["tokens"]).astype(np.int64)
        self.first = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        self.place = np.arange(len(self.tokens)) - np.repeat(self.first, self.lengths)
        self.end = self.tokens[self.first[0] + self.lengths[0] - 1]
        self.runs, self.counts = self.tokens, self.known[self.tokens]

    def before(self, steps: int) -> np.ndarray:
        """The token so many steps before each; end tokens stand before a text."""
        return np.where(self.place >= steps, self.tokens[np.maximum(np.arange(len(self.tokens)) - steps, 0)], self.end)

    def lengthen(self, runs: _Runs, counts: np.ndarray) -> None:
        """Go on to longer runs, of which ``counts`` are known."""
        self.runs, self.counts = runs.ranks, counts[runs.run]


class _Runs:
    """The distinct runs of ``length`` words of a block, in the order in which
    partitions are asked about them.  The block knows the runs that are one word
    shorter, numbered in the order of their words, and their counts."""

    def __init__(self, block: _Block, length: int, parts: int, trained: int):
        # A context is the shorter run that ends one word earlier.  Before a text stand only end tokens, the first of all words.
        context = np.where(block.place > 0, np.roll(block.runs, 1) + 1, 0)
        context = (np.cumsum(np.bincount(context) > 0) - 1)[context]
        self.context_at = _places(context)
        self.ranks = np.unique(context * len(block.ids) + block.tokens, return_inverse=True)[1]
        at = _places(self.ranks)
        learned = np.bincount(self.ranks[np.repeat(~block.held, block.lengths)], minlength=len(at))
        self.names = [block.ids[block.before(i)[self.context_at]] for i in range(length - 1, 0, -1)]
        # A context is followed by a word each time it occurs; the one before a text occurs once for each text.
        start = block.place[self.context_at] == 0
        self.total = np.where(start, block.known[block.end], block.counts[self.context_at - 1])
        self.wide = start | (self.total > trained / (4 * parts))
        mix = np.zeros(len(self.total), np.uint64)
        for name in self.names:
            mix = mixed(mix ^ (name + np.uint64(1)))
        context, word = context[at], block.ids[block.tokens[at]]
        part = mixed(mix[context] ^ np.where(self.wide[context], word + np.uint64(1), np.uint64(0))) % np.uint64(parts)
        part = part.astype(np.min_scalar_type(parts))  # small numbers are sorted in linear time
        order = np.argsort(part, kind="stable")
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        self.run, self.at, self.context, self.learned = back[self.ranks], at[order], context[order], learned[order]
        self.cuts = np.append(0, np.cumsum(np.bincount(part, minlength=parts)))
        self.everywhere = np.flatnonzero(self.wide)
        # The runs of any other context lie together in one partition.
        first = (np.diff(self.context, prepend=-1) != 0) & ~self.wide[self.context]
        self.narrow, self.narrow_cuts = self.context[first], np.append(0, np.cumsum(first))[self.cuts]

    def contexts(self, part: int) -> np.ndarray:
        """Contexts that a partition is asked about, in the order of their ids."""
        return np.sort(np.concatenate([self.narrow[self.narrow_cuts[part]:self.narrow_cuts[part + 1]], self.everywhere]))

    def counts(self, answers: list[dict]) -> np.ndarray:
        counts = np.zeros(len(self.at), np.int64)
        for a in answers:
            counts[self.cuts[a["part"]]:self.cuts[a["part"] + 1]] = expand(a["counts"])
        return counts


def _backs_off(counts: np.ndarray, context: np.ndarray, total: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """Contexts whose sums a block gets from a partition: known ones with a run
    that was not seen, and those that are spread over partitions."""
    lacking = np.zeros(len(total), bool)
    lacking[context[counts == 0]] = True
    return wide | lacking & (total > 0)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _ask_runs(length: int, parts: int, offsets: np.ndarray, trained: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block, rows = _Block(row, offsets), []
            for shorter in range(2, length):
                runs = _Runs(block, shorter, parts, trained)
                block.lengthen(runs, runs.counts(row[f"answers_{shorter}"]))
            runs = _Runs(block, length, parts, trained)
            known, words = np.where(runs.learned > 0, block.counts[runs.at], 0), block.ids[block.tokens[runs.at]]
            for part, (a, b) in enumerate(zip(runs.cuts, runs.cuts[1:], strict=False)):
                asked = runs.contexts(part)
                if len(asked):
                    each = np.bincount(np.searchsorted(asked, runs.context[a:b]), minlength=len(asked))
                    names = np.concatenate([np.empty(0, np.uint64), *(name[asked] for name in runs.names[1:])])
                    rows.append((part, row["block"], squeeze_sorted(runs.names[0][asked]), squeeze(names), squeeze(runs.wide[asked].astype(np.uint8)),
                                 squeeze(each.astype(np.uint32)), squeeze(words[a:b]), squeeze(runs.learned[a:b].astype(np.uint32)),
                                 squeeze(known[a:b])))
            yield _batch(rows, ("part", "block", "heads", "names", "wide", "runs", "words", "learned", "known"))
    return ask


def _count_runs(length: int, types: int, factor: np.ndarray):
    """Answer the blocks with totals of runs of ``types`` words, and per context: whether it has no
    rare runs and, where the block backs off, the numbers of rare runs and the
    discounted counts, by ``factor``, of all its runs without their first word."""
    def count(table: pa.Table) -> pa.Table:
        column = {c: table[c].to_pylist() for c in table.column_names}
        heads = [expand_sorted(v) for v in column["heads"]]
        runs, words, wide = ([expand(v) for v in column[c]] for c in ("runs", "words", "wide"))
        head = np.unique(np.concatenate(heads), return_inverse=True)[1]
        names = [expand(v).reshape(length - 2, -1) for v in column["names"]] if length > 2 else []
        # Contexts of a partition and words of a corpus are each too few for their product to pass 63 bits.
        for i in range(length - 2):
            head = np.unique(head * types + np.concatenate([v[i] for v in names]).astype(np.int64), return_inverse=True)[1]
        n = int(head.max()) + 1
        keys, place = np.unique(np.repeat(head, np.concatenate(runs)) * types + np.concatenate(words).astype(np.int64), return_inverse=True)
        learned = np.concatenate([expand(v) for v in column["learned"]])
        counts = np.bincount(place, learned, minlength=len(keys)).astype(np.int64)
        known = np.zeros(len(keys), np.int64)
        known[place[learned > 0]] = np.concatenate([expand(v) for v in column["known"]])[learned > 0]
        of = keys // types
        total, mass = np.bincount(of, counts, n), np.bincount(of, discounted(known, factor), n)
        few = np.stack([np.bincount(of[counts == r], minlength=n) for r in range(1, RARE + 1)]).astype(np.uint32)
        bare = (few.sum(0) == 0).astype(np.uint8)
        run_cuts, head_cuts = np.cumsum([0, *map(len, words)]), np.cumsum([0, *map(len, heads)])
        part, rows = column["part"][0], []
        for i, block in enumerate(column["block"]):
            found, asked = counts[place[run_cuts[i]:run_cuts[i + 1]]], head[head_cuts[i]:head_cuts[i + 1]]
            sums = asked[_backs_off(found, np.repeat(np.arange(len(asked)), runs[i]), total[asked], wide[i] > 0)]
            rows.append((part, block, squeeze(found), squeeze(bare[asked]), squeeze(few[:, sums].ravel()), squeeze(mass[sums]),
                         None if i else _spectrum(counts)))
        return pa.Table.from_batches([_batch(rows, ("part", "block", "counts", "bare", "few", "mass", "stats"))])
    return count


def _score(parts: int, offsets: np.ndarray, trained: int, types: int, rare: np.ndarray, factors: list[np.ndarray]):
    """``factors`` has the discounts of words, then of runs of two words and more."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row, offsets)
            # Of the run that ends at each token: the last word's probability, and the occurrences that it is a share of.
            below = np.full(len(block.tokens), max(trained + (rare.sum() == 0), 1), np.int64)
            chance = np.where(block.counts > 0, discounted(block.counts, factors[0]), unseen(rare, factors[0])) / below
            for length, factor in enumerate(factors[1:], 2):
                runs, answers = _Runs(block, length, parts, trained), row[f"answers_{length}"]
                counts, n = runs.counts(answers), len(runs.total)
                bare, few, mass = np.zeros(n, bool), np.zeros((RARE, n), np.int64), np.zeros(n)
                for a in answers:
                    own, asked = slice(*runs.cuts[a["part"]:a["part"] + 2]), runs.contexts(a["part"])
                    bare[asked] = expand(a["bare"])
                    sums = asked[_backs_off(counts[own], np.searchsorted(asked, runs.context[own]), runs.total[asked], runs.wide[asked])]
                    few[:, sums] += expand(a["few"]).reshape(RARE, -1)
                    mass[sums] += expand(a["mass"])
                bare[runs.wide] = few[:, runs.wide].sum(0) == 0
                shorter, total = below[runs.context_at], runs.total + bare
                weight = np.where(runs.total > 0, unseen(few.T, factor) / total * shorter / np.maximum(shorter - mass, 1e-300), 1.0)
                value = np.where(counts > 0, discounted(counts, factor) / total[runs.context], weight[runs.context] * chance[runs.at])
                chance, below = value[runs.run], total[runs.context][runs.run]
                block.lengthen(runs, counts)
            base = np.log10((block.known + 0.5) / (trained + 0.5 * (types + 1)))[block.tokens]
            seen = (block.known > 0)[block.tokens].astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(row["ids"], pa.int64()), pa.array(row["held"], pa.bool_()), pa.array(block.lengths.astype(np.int64)),
                *(pa.array(np.add.reduceat(v, block.first)) for v in (seen, base, np.log10(chance))),
            ], names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return score


def _summed(answers: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Statistics of each partition, one row for each; and their parts' numbers."""
    rows = answers.where(F.col("stats").isNotNull()).select("part", "stats").collect()
    return np.array([r[0] for r in rows], int), np.array([r[1] for r in rows], np.int64).reshape(len(rows), len(rows[0][1]) if rows else 0)


def score_documents(docs: DataFrame, held_out: str, order: int = 3) -> DataFrame:
    """Train on the rows whose boolean column ``held_out`` is false and score
    all: (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).
    ``order`` is the length of the longest runs counted."""
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(held_out).alias("held"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    blocks = keep_bucketed(texts.mapInArrow(
        _blocks, "block long, ids array<long>, held array<boolean>, lengths binary, words binary, learned binary, tokens binary"), "block", "lm-blocks")

    answers = keep(blocks.select("block", "words", "learned").mapInArrow(
        _ask_words(parts), "part int, block long, words binary, learned binary",
    ).groupBy("part").applyInArrow(_count_words, "part int, block long, places binary, counts binary, stats array<long>"), "lm-words")
    part, stats = _summed(answers)
    sizes = np.zeros(parts + 1, np.uint64)
    if len(part):
        sizes[part + 1] = stats[:, 0]
    offsets, types = np.cumsum(sizes, dtype=np.uint64), int(stats[:, 1].sum()) if len(part) else 0
    seen = stats[:, 2:].sum(0) if len(part) else np.zeros(RARE + 1, np.int64)
    trained = _trained_tokens(blocks)
    factor, rare = discounts(seen), seen[:RARE]

    def answered(columns: list[str], *more: str) -> DataFrame:
        """Blocks with the answers they got so far; ``more`` names columns of the answers on runs."""
        found = blocks.select("block", *columns)
        for length, table in enumerate(kept, 1):
            told = ("part", "counts", *(more if length > 1 else ["places"]))
            found = found.join(table.groupBy("block").agg(F.collect_list(F.struct(*told)).alias(f"answers_{length}")), "block")
        return found

    kept, factors = [answers], [factor]
    for length in range(2, order + 1):
        table = keep(answered(["held", "lengths", "tokens"]).mapInArrow(
            _ask_runs(length, parts, offsets, trained),
            "part int, block long, heads binary, names binary, wide binary, runs binary, words binary, learned binary, known binary",
        ).groupBy("part").applyInArrow(
            _count_runs(length, int(offsets[-1]), factors[-1]),
            "part int, block long, counts binary, bare binary, few binary, mass binary, stats array<long>"), f"lm-runs-{length}")
        part, stats = _summed(table)
        kept.append(table)
        factors.append(discounts(stats.sum(0) if len(part) else seen))

    scored = answered(["ids", "held", "lengths", "tokens"], "bare", "few", "mass").mapInArrow(
        _score(parts, offsets, trained, types, rare, factors),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(trained).cast("long"))


def _trained_tokens(blocks: DataFrame) -> int:
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([
                int(expand(v).sum(dtype=np.int64)) for v in batch.column("learned").to_pylist()], pa.int64())], names=["n"])

    return blocks.select("learned").mapInArrow(total, "n long").agg(F.sum("n")).first()[0] or 0


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all documents but fold 1 and score all of them."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", (id_fold() == 1).alias("held_out"))
    return score_documents(docs, "held_out").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
