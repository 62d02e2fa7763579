"""Documents linked by the Jaccard similarity of their word n-grams, and the groups they form.

A document's set holds its distinct n-grams of lower-cased words.  Two documents link when
``100 * shared >= percent * union``.  Documents with equal sets are one class, compared once.

Candidates come from prefix filtering.  All sets are ordered alike, rarest first: an n-gram
is as rare as its rarest word, and ties go by hash.  A passage that many texts share may hold a
rare word, so n-grams that would still be among the first few of many sets come last in the
order.  Two sets that link must share an n-gram among the first few of each, whatever the order, so only those are
joined on.  Then, for each pair once:

* length filter: one set is not too small for the other;
* positional filter: with the n-grams after the last shared one, the overlap can still be reached.
  Of the set whose first few end earlier in the order, those that no other set has among its
  first few don't count; of the other set, all do, since its partner may have them further on;
* suffix filter: both sets are cut at the same fixed hashes; parts of an odd size in one set and an even
  size in the other differ in one n-gram at least, which bounds the overlap;
* verification on the whole texts.

A large group of near copies shares its rare n-grams, which would pair all with all.  So a
first pass compares sets with hubs, one per n-gram, and joins what links into components: each
set with the hub of most of its n-grams, and only if these don't link with its other hubs.
The second pass compares, again per n-gram, only sets of different components.  Every link
between two components is found that way, so the components are those of all links.  The copies
just too different to link still meet nearly all others there, so it compares whole blocks of sets by
all filters, as arrays, and makes rows only of the pairs that pass.

Results by case: null, empty and blank texts have an empty set and link with nothing; a text
shorter than an n-gram is one n-gram; null doc_ids take part and name a component only if it
has no other; repeated rows are members as often as they come; an empty table gives an empty table.
Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .frames import sized, stored
from .text_arrays import join_hashes, lower_ascii, mix, ranges, running_hash, span_hashes, text_slices, words

#: A word counts as frequent from this share of all words on, so that at most a million words do.
FREQUENT_SHARE = 1e-6
#: Parts that the suffix filter cuts a set into; of each it keeps whether its size is odd.
PARTS = 1024
#: Sets that have an n-gram among their first few from which on it goes to the end of the order.
CROWDED = 30
#: Bit of an n-gram's rank that says so, above those of a million different counts.
LAST_BIT = 20
#: N-grams moved to the end of the order, at most; the most crowded go first.
MOVED = 1_000_000
#: Sets of one n-gram that a task compares with as many others; larger groups are dealt out in blocks.
BLOCK = 4096
#: Pairs compared at a time.
PAIRS = 1 << 17
#: What the positional filter reads of a set, for one of its n-grams.
PLACE = ("n", "usable", "end", "pos", "rank", "bits")
#: Different words whose counts a task keeps before it passes them on.
COUNTED_WORDS = 4_000_000


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = lower_ascii(data)
    row, start, end = words(data, offsets)
    return row, span_hashes(running_hash(data), start, end)


def word_counts(docs: DataFrame) -> DataFrame:
    """word (hash), n: how often each word occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            unique, which = np.unique(np.concatenate([k for k, _ in kept]), return_inverse=True)
            return unique, np.bincount(which, np.concatenate([n for _, n in kept]), len(unique)).astype(np.int64)

        def out() -> pa.RecordBatch:
            word, n = merged()
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            for _, offsets, data in text_slices(batch.column("text")):
                kept.append(np.unique(_hashed_words(data, offsets)[1], return_counts=True))
                if sum(len(k) for k, _ in kept) > COUNTED_WORDS:
                    kept = [merged()]
                    if len(kept[0][0]) > COUNTED_WORDS // 2:
                        yield out()
                        kept = []
        if kept:
            yield out()

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Shingles:
    """Distinct n-grams of each row of a string column, as sorted 64-bit hashes."""

    def __init__(self, width: int, frequent: tuple[np.ndarray, np.ndarray] | None = None):
        self.width, self.frequent = width, frequent

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
        for _, offsets, data in text_slices(texts):
            row, word = _hashed_words(data, offsets)
            bounds = np.searchsorted(row, np.arange(len(offsets)))
            n = max(len(word) - self.width + 1, 0)
            grams = join_hashes(*[word[i:i + n] for i in range(self.width)])
            rarity = None
            if self.frequent:
                known, counts = self.frequent
                at = np.minimum(np.searchsorted(known, word), max(len(known) - 1, 0))
                often = np.where(known[at] == word, counts[at], 0) if len(known) else np.zeros(len(word), np.int64)
                rarity = np.minimum.reduce([often[i:i + n] for i in range(self.width)])
            for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if last == first:
                    yield np.zeros(0, np.uint64), np.zeros(0, np.int64)
                elif last - first < self.width:
                    whole = join_hashes(np.array([last - first], np.uint64), *[word[i:i + 1] for i in range(first, last)])
                    yield whole, np.zeros(1, np.int64)
                else:
                    unique, at = np.unique(grams[first:last - self.width + 1], return_index=True)
                    yield unique, rarity[first + at] if self.frequent else None


def _first_few(n: int, percent: int) -> int:
    """How many n-grams of a set of ``n`` must be looked at to find one of any set that links with it."""
    return n + (n * percent) // -100 + 1 if n else 0


def _crowded(docs: DataFrame, width: int, percent: int, table) -> np.ndarray:
    """Hashes of the n-grams that are among the first few of many texts when ordered by their rarest words, sorted."""

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(width, table.value)
        for batch in batches:
            kept = [unique[np.lexsort((unique, rarity))[:_first_few(len(unique), percent)]] for unique, rarity in shingles(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *kept]).view(np.int64))], ["gram"])

    counts = docs.select("text").mapInArrow(firsts, "gram long").groupBy("gram").agg(F.count(F.lit(1)).alias("many"))
    found = counts.where(F.col("many") > CROWDED).orderBy(F.desc("many"), "gram").limit(MOVED).select("gram").toPandas()["gram"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document: doc_id, _k, set (hash; null if empty), n, prefix (rarest first), end (its last place in the order), parts (bits: odd sizes)."""
    counts = stored(word_counts(docs))
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") > total * FREQUENT_SHARE).toPandas()  # at most 1 / FREQUENT_SHARE rows
    known = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    # Counts only set an order, so their ranks do, which fit 20 bits.
    rank = np.unique(frequent["n"].to_numpy(np.int64), return_inverse=True)[1] + 1
    table = docs.sparkSession.sparkContext.broadcast((known[order], rank[order]))
    crowded = docs.sparkSession.sparkContext.broadcast(_crowded(docs, width, percent, table))

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(width, table.value)
        for batch in batches:
            sets, sizes, prefixes, ends, parts = [], [], [], [], []
            for unique, rarity in shingles(batch.column("text")):
                n = len(unique)
                sizes.append(n)
                sets.append(int(mix(mix(unique).sum(keepdims=True)).view(np.int64)[0]) if n else None)
                if n and len(crowded.value):
                    at = np.minimum(np.searchsorted(crowded.value, unique), len(crowded.value) - 1)
                    rarity = rarity + ((crowded.value[at] == unique) << LAST_BIT)
                first = np.lexsort((unique, rarity))[:_first_few(n, percent)]
                prefixes.append(unique[first].view(np.int64))
                ends.append(int(rarity[first[-1]]) << 42 | int(unique[first[-1]]) >> 22 if n else None)
                odd = np.bincount((unique >> np.uint64(44)).astype(np.int64) % PARTS, minlength=PARTS) % 2
                parts.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_k"), pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(ends, pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
                ["doc_id", "_k", "set", "n", "prefix", "end", "parts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("_k"), "text").mapInArrow(
        signatures, f"doc_id {kind}, _k long, set long, n long, prefix array<long>, end long, parts array<long>")


def _enough(shared: Column, a: str, b: str, percent: int) -> Column:
    """Whether ``shared`` n-grams of sets of sizes ``a`` and ``b`` make a link."""
    return 100 * shared >= percent * (F.col(a) + F.col(b) - shared)


def _ordered(pairs: DataFrame) -> DataFrame:
    """The pairs with their smaller set as a: a, a_n, a_rest, b, b_n, b_rest."""
    side = lambda x: F.struct(F.col(x).alias("set"), F.col(f"{x}_n").alias("n"), F.col(f"{x}_rest").alias("rest"))
    both = pairs.select(F.least(side("a"), side("b")).alias("a"), F.greatest(side("a"), side("b")).alias("b"))
    return both.select(*[F.col(f"{x}.{c}").alias(x if c == "set" else f"{x}_{c}") for x in "ab" for c in ("set", "n", "rest")])


def _last_shared(pairs: DataFrame, percent: int) -> DataFrame:
    """Positional filter for pairs with a row for every prefix n-gram that they share; leaves one row each."""
    once = pairs.groupBy("a", "b").agg(
        F.first("a_n").alias("a_n"), F.first("b_n").alias("b_n"), F.count(F.lit(1)).alias("shared"),
        # The order is one for all sets, so both are what is left after the same n-gram, the last.
        F.min("a_rest").alias("a_rest"), F.min("b_rest").alias("b_rest"))
    return once.where(_enough(F.col("shared") + F.least("a_rest", "b_rest"), "a_n", "b_n", percent)).select("a", "b", "a_n", "b_n")


def _alike(percent: int) -> Column:
    """Suffix filter: whether sets with ``a_parts`` and ``b_parts`` may share enough, given how many parts surely differ."""
    differ = sum((F.bit_count(F.col("a_parts")[i].bitwiseXOR(F.col("b_parts")[i])) for i in range(PARTS // 64)), F.lit(0))
    return _enough((F.col("a_n") + F.col("b_n") - differ) / 2, "a_n", "b_n", percent)


def _suffix_filter(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that pass the suffix filter."""
    pairs, parts = stored(pairs), sets.select("set", "parts")
    cut = pairs.join(parts.toDF("a", "a_parts"), "a").join(parts.toDF("b", "b_parts"), "b")
    return stored(cut.where(_alike(percent)).select("a", "b"))


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of batches sorted by ``keys``, cut only where a group ends."""
    rest = None
    for batch in batches:
        batch = pa.concat_batches([rest, batch]) if rest else batch
        columns = [batch.column(k).to_numpy() for k in keys]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        last = int(new[-1]) if len(new) else 0
        if last:
            yield batch.slice(0, last)
        rest = batch.slice(last)
    if rest:
        yield rest


def _in_reach(a: dict[str, np.ndarray], b: dict[str, np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The filter of :func:`linked_groups` for one shared n-gram, on the :data:`PLACE` of each pair: whether it passes, a_rest and b_rest."""
    rest = [np.where(x["end"] < y["end"], x["usable"] - x["rank"], x["n"] - x["pos"]) - 1 for x, y in ((a, b), (b, a))]
    before = np.minimum(*[x["rank"] - np.bitwise_count((x["bits"] & ~y["bits"]).view(np.uint64)) for x, y in ((a, b), (b, a))])
    shared = before + 1 + np.minimum(*rest)
    fits = np.maximum(a["n"], b["n"]) * percent <= np.minimum(a["n"], b["n"]) * 100
    return fits & (100 * shared >= percent * (a["n"] + b["n"] - shared)), *rest


def _across(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share an n-gram but no component and pass the length, positional and suffix filters.

    Returns a, a_n, a_rest, b, b_n, b_rest for every n-gram that a pair shares among the first few.

    ``entries`` has, besides these and ``parts``, the n-gram's largest component, the number of its sets (``many``) and of
    those in that component (``most``).  Of two sets in different components, one at least is outside the largest.  Such
    sets ask and all sets answer: blocks of the ones meet blocks of the others in cells.
    """
    outside = F.col("component") != F.col("largest")
    down, along = (F.ceil(F.greatest(n, F.lit(1)) / BLOCK).cast("int") for n in (F.col("many") - F.col("most"), F.col("many")))
    entries = entries.withColumns({"outside": outside, "down": down, "along": along}).withColumns({
        "i": F.expr("cast(pmod(set, down) as int)"), "j": F.expr("cast(pmod(set, along) as int)")})
    answering = F.expr("transform(sequence(0, down - 1), x -> x * along + j)")
    asking = F.expr("transform(sequence(0, along - 1), x -> i * along + x)")
    dealt = entries.withColumn("cell", F.explode(F.when(F.col("outside"), F.array_union(answering, asking)).otherwise(answering)))
    dealt = dealt.select("gram", "cell", "set", "component", "outside", (F.col("outside") & F.expr("cell div along = i")).alias("asks"),
                         F.expr("cell % along = j").alias("answers"), *[F.col(c).cast("long").alias(c) for c in PLACE], "parts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches, ["gram", "cell"]):
            gram, cell, name, component = (batch.column(c).to_numpy() for c in ("gram", "cell", "set", "component"))
            place = {c: batch.column(c).to_numpy() for c in PLACE}
            n = place["n"]
            outside, asks, answers = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("outside", "asks", "answers"))
            parts = batch.column("parts").flatten().to_numpy().view(np.uint64).reshape(len(n), -1)
            first = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (cell[1:] != cell[:-1])))
            size = np.diff(np.append(first, len(n)))
            group = np.repeat(np.arange(len(first)), size)
            asking = np.flatnonzero(asks)
            done = np.cumsum(size[group[asking]])
            for some in np.split(asking, np.flatnonzero(np.diff(done // PAIRS)) + 1):
                a, b = np.repeat(some, size[group[some]]), ranges(first[group[some]], size[group[some]])
                met = answers[b] & (component[a] != component[b]) & (~outside[b] | (name[a] < name[b]))
                a, b = a[met], b[met]
                both = n[a] + n[b]
                twice = both - np.bitwise_count(parts[a] ^ parts[b]).sum(axis=1, dtype=np.int64)  # shared n-grams, at most
                near = 100 * twice >= percent * (2 * both - twice)
                a, b = a[near], b[near]
                fits, a_rest, b_rest = _in_reach(*[{c: values[at] for c, values in place.items()} for at in (a, b)], percent)
                found = [name[a], n[a], a_rest, name[b], n[b], b_rest]
                yield pa.RecordBatch.from_arrays([pa.array(c[fits]) for c in found], columns)

    columns = ["a", "a_n", "a_rest", "b", "b_n", "b_rest"]
    schema = ", ".join(f"{c} long" for c in columns)
    return dealt.repartition("gram", "cell").sortWithinPartitions("gram", "cell").mapInArrow(compare, schema)


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that link, judged on the whole texts."""
    used = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    keys = sized(stored(sets.join(used, "set", "left_semi").select("set", "_k")))
    texts = stored(docs.select(F.xxhash64("doc_id", "text").alias("_k"), "text").join(keys, "_k")
                   .dropDuplicates(["set"]).select("set", "text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(width)
        for batch in batches:
            links = []
            for (a, _), (b, _) in zip(shingles(batch.column("a_text")), shingles(batch.column("b_text"))):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                links.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(links, pa.bool_()))

    # The side that may name one hub many times is joined first; the second join deals its pairs out.
    return pairs.join(texts.toDF("a", "a_text"), "a").join(texts.toDF("b", "b_text"), "b") \
        .select("a", "b", "a_text", "b_text").mapInArrow(judge, "a long, b long")


def linked_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, component and _k for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links lead to, the row's own included.
    ``component`` names the group even without ids, and is null for empty sets.  ``_k`` hashes
    doc_id and text, to join the result back to its rows.
    """
    signed = stored(shingle_sets(docs, width, percent))
    sets = stored(signed.where("n > 0").groupBy("set").agg(
        F.min("_k").alias("_k"), F.first("n").alias("n"), F.first("prefix").alias("prefix"), F.first("end").alias("end"),
        F.first("parts").alias("parts")))
    # Most n-grams are in one prefix only, so all else about a set is joined to those that are left.
    many = F.count(F.lit(1)).over(Window.partitionBy("gram"))  # a set has an n-gram once
    entries = stored(sets.select("set", F.posexplode("prefix").alias("pos", "gram")).withColumn("many", many).where("many > 1").drop("many"))
    # N-grams of no other prefix can't be shared with a set whose prefix ends later, which bounds the overlap with it.
    usable = entries.groupBy("set").agg(F.count(F.lit(1)).alias("common")).join(
        sets.select("set", "n", "end", F.size("prefix").alias("first")), "set").select(
        "set", "n", "end", (F.col("n") - F.col("first") + F.col("common")).alias("usable"))
    # Of the n-grams before one in the order: how many other sets have, and which of 64 bits their hashes set.
    ahead = Window.partitionBy("set").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    entries = stored(entries.join(stored(usable), "set").select(
        "gram", "set", "n", "usable", "end", "pos", F.count(F.lit(1)).over(ahead).alias("rank"),
        F.coalesce(F.bit_or(F.expr("shiftleft(1L, cast(pmod(gram, 64) as int))")).over(ahead), F.lit(0)).cast("long").alias("bits")))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("gram", F.col("set").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in PLACE])

    def possible(pairs: DataFrame) -> DataFrame:
        """Length and first positional filter, for one shared n-gram of a pair.  a_rest and b_rest count what may be shared after it."""
        pairs = pairs.withColumns({f"{x}_rest": F.when(F.col(f"{x}_end") < F.col(f"{y}_end"), F.col(f"{x}_usable") - F.col(f"{x}_rank"))
                                   .otherwise(F.col(f"{x}_n") - F.col(f"{x}_pos")) - 1 for x, y in ("ab", "ba")})
        # Each bit that only one side has is an n-gram that the other lacks.
        before = F.least(*[F.col(f"{x}_rank") - F.bit_count(F.col(f"{x}_bits").bitwiseAND(F.bitwise_not(f"{y}_bits")))
                           for x, y in ("ab", "ba")])
        return pairs.where((F.greatest("a_n", "b_n") * percent <= F.least("a_n", "b_n") * 100)
                           & _enough(before + 1 + F.least("a_rest", "b_rest"), "a_n", "b_n", percent))

    # The hub of an n-gram is the set with the fewest n-grams of its own, which is likely in the middle of its copies.
    hubs = stored(entries.groupBy("gram").agg(F.min(F.struct((F.col("n") - F.col("usable")).alias("own"), "set", "n", "usable", "end", "pos", "rank", "bits"))
                                              .alias("hub")).select("gram", "hub.*"))
    to_hub = side(hubs, "a").join(side(entries, "b"), "gram").where("a != b")
    shared = possible(to_hub).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"), *[F.first(c).alias(c) for c in ("a_n", "b_n")])
    best = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("shared"), "a"))  # a set has no more hubs than first n-grams
    to_hub = stored(shared.withColumn("choice", best))

    def linked(pairs: DataFrame) -> DataFrame:
        return stored(_verified(_suffix_filter(pairs.select("a", "b", "a_n", "b_n"), sets, percent), sets, docs, width, percent))

    links = linked(to_hub.where("choice = 1"))
    links = links.unionByName(linked(to_hub.where("choice > 1").join(links.select("b"), "b", "left_anti")))

    label = components(links).select(F.col("node").alias("set"), "component")
    entries = stored(entries.join(label, "set", "left").withColumn("component", F.coalesce("component", "set")))
    largest = entries.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("many")).groupBy("gram").agg(
        F.max_by("component", F.struct("many", "component")).alias("largest"), F.count(F.lit(1)).alias("different"),
        F.sum("many").alias("many"), F.max("many").alias("most"))
    entries = stored(entries.join(stored(largest.where("different > 1").drop("different")), "gram"))
    across = _across(entries.join(sets.select("set", "parts"), "set"), percent)
    rest = stored(_last_shared(_ordered(across), percent).select("a", "b"))
    more = _verified(rest, sets, docs, width, percent)

    label = components(links.unionByName(more)).select(F.col("node").alias("set"), "component")
    member = signed.select("doc_id", "_k", "n", "set").join(label, "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    member = stored(member)
    smallest = stored(member.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id")))
    return member.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"), "component", "_k")


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group; documents without words all stay, as often as they come."""
    groups = linked_groups(docs, width, percent).where("component IS NOT NULL")
    chosen = stored(groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_k")).alias("first"))
                    .select("first._k"))
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    kept = docs.where(has_words).withColumn("_k", F.xxhash64("doc_id", "text")).join(chosen, "_k", "left_semi").dropDuplicates(["_k"])
    return kept.drop("_k").unionByName(docs.where(~has_words))
