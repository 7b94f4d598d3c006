"""Joins documents whose word shingles have a Jaccard similarity of at least a threshold, and groups them.

Only documents that share one of their rarest shingles can be that similar, so each document is looked up by
the rarest of its shingles alone (prefix filter).  Length, the place of the shared shingle and a bitmap of
the whole set bound the overlap of a candidate pair from above before its sets are compared in full.

Documents with the same set are one candidate.  Groups with thousands of similar documents are joined in two
steps: first every document with the one in its posting list that has the fewest rarer shingles, then only
pairs that these links have not brought together already.  This settles the groups.  All links lie within
them, so to count or list the links, the sets of a group are compared block by block, each with each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.texts import flat, hash_marks, is_marked, lower_ascii, mixed, read_table, sliced, span_hashes, word_spans
from fleetlens.session import scratch_path

SHINGLE_WORDS = 3
PERCENT = 90
COUNTER_BITS = 20
CHUNK_BITS = 10
BITMAP_LONGS = 32
BLOCK_SETS = 128
BLOCK_COLUMNS = 1 << 14


def shingle_sets(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every row in ascending order, and each row's offset (one more than rows).

    Words are lower-cased in A-Z only.  A row with fewer than ``k`` words has its whole sequence as one
    shingle, a row without words none.
    """
    raw, offsets = flat(column)
    raw = lower_ascii(raw)
    starts, ends, rows = word_spans(raw, offsets)
    words = span_hashes(raw, starts, ends)
    n = np.bincount(rows, minlength=len(column))
    first = np.cumsum(n) - n
    shingles = words.copy()
    left = (first + n)[rows] - np.arange(len(words))  # words from here to the end of the row
    for i in range(1, k):
        more = left > i
        shingles[more] = mixed(shingles[more]) * np.uint64(0x9FB21C651E98DF25) + words[np.flatnonzero(more) + i]
    whole = (left >= k) | ((n[rows] < k) & (np.arange(len(words)) == first[rows]))
    hashes, owner = mixed(shingles[whole] + np.minimum(n[rows][whole], k).astype(np.uint64)), rows[whole]
    cuts = np.searchsorted(owner, np.arange(len(column) + 1)).tolist()
    for a, b in zip(cuts, cuts[1:]):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.concatenate(([0], np.cumsum(np.bincount(owner[fresh], minlength=len(column)))))


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text_column).alias("_text"))


def _described(rows: DataFrame, k: int) -> DataFrame:
    """Size, digest and parity bitmap of each document's set.

    The bitmap has a bit for each hash value modulo its length, set if the set holds an odd number of such
    hashes.  Two sets differ in at least as many members as their bitmaps do in bits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "_text"):
            hashes, ends = shingle_sets(batch.column(1), k)
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(h, dtype=np.uint64))) for h in (hashes, mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)))]
            digests = [(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]
            owner = np.repeat(np.arange(len(batch)), np.diff(ends))
            bits = (hashes % np.uint64(64 * BITMAP_LONGS)).astype(np.int64)
            bitmaps = np.zeros(len(batch) * BITMAP_LONGS, np.uint64)
            np.bitwise_xor.at(bitmaps, owner * BITMAP_LONGS + bits // 64, np.uint64(1) << (bits % 64).astype(np.uint64))
            bitmaps = bitmaps.view(np.int64).reshape(len(batch), BITMAP_LONGS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(ends)), *map(pa.array, digests), pa.array(list(bitmaps), pa.list_(pa.int64()))],
                                             ["_id", "n", "d1", "d2", "bitmap"])

    return rows.mapInArrow(run, "_id long, n long, d1 long, d2 long, bitmap array<long>")


def shingle_counts(rows: DataFrame, k: int) -> np.ndarray:
    """How many documents hold a shingle of each of ``2**COUNTER_BITS`` hash values: a table of fixed size."""
    width = 1 << CHUNK_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in sliced(batches, "_text"):
            counts += np.bincount(shingle_sets(batch.column(1), k)[0] >> np.uint64(64 - COUNTER_BITS), minlength=len(counts))
        parts = counts.reshape(-1, width)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array(list(parts), pa.list_(pa.int64()))], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + counts.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(list(sums.values()), pa.list_(pa.int64()))], ["part", "counts"])

    schema = "part long, counts array<long>"
    total = np.zeros((1 << (COUNTER_BITS - CHUNK_BITS), width), np.int64)
    for part, counts in rows.select("_text").select(F.lit(0).alias("_id"), "_text").mapInArrow(run, schema).repartition("part").mapInArrow(add, schema).collect():
        total[part] = counts
    return total.ravel()


def _prefixes(rows: DataFrame, counts: np.ndarray, k: int, percent: int) -> DataFrame:
    """The rarest shingles of each document, with their place in its order and the size of its set.

    Both share the number ``at``, the place in its upper half, as these rows are most of what is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "_text"):
            hashes, ends = shingle_sets(batch.column(1), k)
            n = np.diff(ends)
            owner = np.repeat(np.arange(len(n)), n)
            # By count and then by hash: hashes are in order, and a stable sort keeps that among equal keys.
            keys, ranked, cuts = counts[hashes >> np.uint64(64 - COUNTER_BITS)], np.arange(len(hashes)), ends.tolist()
            for a, b in zip(cuts, cuts[1:]):
                ranked[a:b] = np.argsort(keys[a:b], kind="stable") + a
            place = np.arange(len(hashes)) - ends[:-1][owner]
            # A partner shares at least percent of the n shingles, so it shares one of the first n - that + 1.
            first = place <= (n - -(-n * percent // 100))[owner]
            own = owner[first]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own)), pa.array((place[first] << 32) + n[own]),
                                              pa.array(hashes[ranked][first].view(np.int64))], ["_id", "at", "shingle"])

    return rows.mapInArrow(run, "_id long, at long, shingle long")


def _sets_of(rows: DataFrame, ids: DataFrame, k: int) -> DataFrame:
    """The sets of the documents in ``ids``, and perhaps of some others, with their first digest.

    A bitmap of fixed size drops most other documents before their sets are built; joins with ``ids`` do the rest.
    """
    wanted = hash_marks(ids, F.xxhash64("_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in sliced([batch.filter(pa.array(is_marked(wanted, batch.column(2).to_numpy())))], "_text"):
                hashes, ends = shingle_sets(piece.column(1), k)
                packed, cuts = hashes.tobytes(), (8 * ends).tolist()
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)))
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)),
                                                  pa.array([packed[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], ["_id", "d1", "members"])

    return rows.where("_id is not null").select("_id", "_text", F.xxhash64("_id").alias("_h")).mapInArrow(run, "_id long, d1 long, members binary")


def _may_link(x: str, y: str, percent: int) -> Column:
    """False where sizes, bitmaps or the places of a shared shingle rule out that two sets are similar enough.

    ``x`` and ``y`` name structs or aliases with ``n``, ``place`` and ``bitmap``.
    """
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    needed = F.ceil((n + m) * percent / (100 + percent) - 1e-6)
    before, after = F.least(f"{x}.place", f"{y}.place"), F.least(n - F.col(f"{x}.place"), m - F.col(f"{y}.place"))
    differing = F.aggregate(F.zip_with(f"{x}.bitmap", f"{y}.bitmap", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, bits: total + bits)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (before + after >= needed) & (differing <= n + m - 2 * needed)


def _linked(rows: DataFrame, pairs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, each compared once."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct()
    sets = _sets_of(rows, ids, k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    both = (pairs.join(sets.select(F.col("_id").alias("a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("_id").alias("b"), F.col("members").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _similar_sets(x: list[np.ndarray], y: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``x`` (down) are similar enough to which of ``y`` (across)."""
    sizes = np.array([len(v) for v in x + y])
    values, place = np.unique(np.concatenate(x + y), return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    # Only members that both sides hold can be shared.
    common = np.bincount(place[owner < len(x)], minlength=len(values)).astype(bool) & np.bincount(place[owner >= len(x)], minlength=len(values)).astype(bool)
    held = common[place]
    owner, column = owner[held], (np.cumsum(common) - 1)[place[held]]
    shared = np.zeros((len(x), len(y)), np.int64)
    for start in range(0, int(common.sum()), BLOCK_COLUMNS):
        here = (column >= start) & (column < start + BLOCK_COLUMNS)
        table = np.zeros((len(sizes), min(BLOCK_COLUMNS, int(common.sum()) - start)), np.float32)
        table[owner[here], column[here] - start] = 1
        shared += (table[:len(x)] @ table[len(x):].T).astype(np.int64)
    return 100 * shared >= percent * (sizes[:len(x), None] + sizes[None, len(x):] - shared)


def _block_links(rows: DataFrame, nodes: DataFrame, k: int, percent: int, listed: bool) -> DataFrame:
    """All links between the different sets of each group: ``a`` and ``b``, or per set ``d1`` and ``links``, their number.

    ``nodes`` has for each set its digest ``d1``, ``rep``, ``weight`` (its documents) and group, ``part``.  The sets of a
    group are dealt into blocks, and each pair of blocks is compared on its own, so no task gets a whole group.
    """
    parts = nodes.groupBy("part").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("part", F.ceil(F.col("_n") / BLOCK_SETS).alias("_blocks"))
    placed = nodes.join(parts, "part").withColumn("block", F.pmod(F.xxhash64("d1"), "_blocks"))
    sets = _sets_of(rows, placed.select(F.col("rep").alias("_id")), k)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("other")
    dealt = (placed.join(sets.withColumnRenamed("_id", "rep"), ["rep", "d1"]).select("part", "block", "d1", "rep", "weight", "members", other)
             .select("part", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "d1", "rep", "weight", "members"))
    names = ["a", "b"] if listed else ["d1", "links"]

    def compared(group: pa.Table) -> pa.RecordBatch:
        i, j, block, d1, rep, weight = (group.column(c).to_numpy() for c in ("i", "j", "block", "d1", "rep", "weight"))
        # Rows that repeat an id and its text bring the same set again.
        once = np.unique(d1, return_index=True)[1]
        x, y = once[block[once] == i[0]], once[block[once] == j[0]]
        out = [np.zeros(0, np.int64)] * 2
        if len(x) and len(y) and len(once) > 1:
            members = group.column("members").combine_chunks()
            sets = {n: np.frombuffer(members[n].as_buffer(), np.uint64) for n in once.tolist()}
            linked = _similar_sets([sets[n] for n in x.tolist()], [sets[n] for n in y.tolist()], percent) & (d1[x][:, None] != d1[y][None, :])
            if listed:
                a, b = np.nonzero(np.triu(linked) if i[0] == j[0] else linked)
                out = [np.minimum(rep[x[a]], rep[y[b]]), np.maximum(rep[x[a]], rep[y[b]])]
            else:
                out = [d1[x], linked @ weight[y]]
                if i[0] != j[0]:
                    out = [np.concatenate((out[0], d1[y])), np.concatenate((out[1], weight[x] @ linked))]
        return pa.RecordBatch.from_arrays([pa.array(v.astype(np.int64)) for v in out], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            keys = np.stack([table.column(c).to_numpy() for c in ("part", "i", "j")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            for start, stop in zip(cuts, cuts[1:]):
                yield compared(table.slice(start, stop - start))
            rest = table.slice(cuts[-1])
        if rest is not None and len(rest):
            yield compared(rest)

    return dealt.repartition("part", "i", "j").sortWithinPartitions("part", "i", "j").mapInArrow(run, ", ".join(f"{c} long" for c in names))


def _grouped(spark: SparkSession, rows: DataFrame, percent: int, k: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Described rows, the class of each document with the same set, and the components of classes with links."""
    described = _stored(spark, _described(rows, k), "sets")
    full = described.where("n > 0 and _id is not null")
    classes = _stored(spark, full.join(full.groupBy("n", "d1", "d2").agg(F.min("_id").alias("rep")), ["n", "d1", "d2"])
                      .select("_id", "rep", "n", "d1", "bitmap"), "classes")

    # Dealt out once, for the hubs and for the lists: texts are cut into shingles and shuffled a single time.
    prefixes = _prefixes(rows.where("_id is not null"), shingle_counts(rows, k), k, percent).repartition("shingle")
    # The document with the fewest rarer shingles is the one that its copies were most likely made from.
    hubs = (prefixes.groupBy("shingle").agg(F.min_by("_id", "at").alias("hub"), F.min("at").alias("hub_at"), F.min("_id").alias("_low"), F.max("_id").alias("_high"))
            .where("_low < _high").drop("_low", "_high"))
    size = lambda at: F.col(at).bitwiseAND(F.lit((1 << 32) - 1))
    listed = _stored(spark, prefixes.join(hubs, "shingle").select("shingle", "_id", size("at").alias("n"), F.shiftright("at", 32).alias("place"), "hub", size("hub_at").alias("hub_n")),
                     "postings")

    pairs = listed.where(f"_id != hub and 100 * least(n, hub_n) >= {percent} * greatest(n, hub_n)").select("_id", "n", "hub", "hub_n").distinct()
    pairs = (pairs.join(classes.select("_id", "n", F.struct("rep", "n", "bitmap", F.lit(0).alias("place")).alias("x")), ["_id", "n"])
             .join(classes.select(F.col("_id").alias("hub"), F.col("n").alias("hub_n"), F.struct("rep", "n", "bitmap", F.lit(0).alias("place")).alias("y")), ["hub", "hub_n"])
             .where((F.col("x.rep") != F.col("y.rep")) & _may_link("x", "y", percent)))
    pairs = _stored(spark, pairs.select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct(), "pairs")
    links = _linked(rows, pairs, k, percent)
    # An id with several texts joins their classes.
    several = classes.groupBy("_id").agg(F.min("rep").alias("a"), F.max("rep").alias("b"), F.collect_set("rep").alias("all")).where("a != b")
    links = _stored(spark, links.unionByName(several.select("a", F.explode("all").alias("b")).where("a != b")), "links")
    groups = connected_components(spark, links)

    group = F.coalesce("component", "rep")
    # Copies become one row per shingle before they are shuffled to their class.
    members = listed.join(classes.select("_id", "n", "rep"), ["_id", "n"]).select("shingle", "rep", "n", "place").distinct()
    members = (members.join(groups, F.col("rep") == F.col("node"), "left")
               .select("shingle", "rep", "n", "place", group.alias("part")).distinct())
    split = members.groupBy("shingle").agg(F.min("part").alias("_low"), F.max("part").alias("_high")).where("_low < _high").select("shingle")
    members = _stored(spark, members.join(split, "shingle").join(classes.where("_id = rep").select("rep", "n", "bitmap").distinct(), ["rep", "n"]), "members")
    candidates = members.alias("x").join(members.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") < F.col("y.part")) & _may_link("x", "y", percent))
    candidates = candidates.select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct()
    more = _linked(rows, _stored(spark, candidates.join(pairs, ["a", "b"], "left_anti"), "rest"), k, percent)
    return described, classes, connected_components(spark, links.unionByName(more))


def _nodes(classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Per different set its digest, smallest document, number of documents and group."""
    sets = classes.select("_id", "rep", "d1").distinct().groupBy("d1", "rep").agg(F.count(F.lit(1)).alias("weight"))
    return sets.join(groups, F.col("rep") == F.col("node"), "left").select("d1", "rep", "weight", F.coalesce("component", "rep").alias("part"))


def similar_documents(spark: SparkSession, docs: DataFrame, percent: int = PERCENT, k: int = SHINGLE_WORDS,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row its id, ``n_shingles`` and ``component_id``, the smallest id that it reaches over similar documents.

    Two documents are linked if the shared part of their sets of ``k``-word shingles is at least ``percent``
    of their union.  Texts that are null or without words link with nothing.  Rows with one id count as one
    document; a row with a null id is linked with nothing and has a null component.  Other columns are left out.
    """
    described, classes, groups = _grouped(spark, _rows(docs, id_column, text_column), percent, k)
    found = (classes.select("_id", "rep").join(groups, F.col("rep") == F.col("node"), "left")
             .groupBy("_id").agg(F.min(F.coalesce("component", "rep")).alias("component_id")))
    return described.join(found, "_id", "left").select(F.col("_id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "_id").alias("component_id"))


def document_links(spark: SparkSession, docs: DataFrame, percent: int = PERCENT, k: int = SHINGLE_WORDS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every link ``a`` < ``b`` between documents with different sets; the smallest id stands for all with one set.

    See :func:`similar_documents` for what is linked.
    """
    rows = _rows(docs, id_column, text_column)
    _, classes, groups = _grouped(spark, rows, percent, k)
    return _block_links(rows, _nodes(classes, groups), k, percent, listed=True).where("a < b").distinct()


def linked_documents(spark: SparkSession, docs: DataFrame, percent: int = PERCENT, k: int = SHINGLE_WORDS,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of :func:`similar_documents` with ``n_links``, the number of other documents that each is linked with.

    Copies count one by one.  If an id has several texts, the links of each of them count.
    """
    rows = _rows(docs, id_column, text_column)
    described, classes, groups = _grouped(spark, rows, percent, k)
    nodes = _stored(spark, _nodes(classes, groups), "nodes")
    counts = _block_links(rows, nodes, k, percent, listed=False).groupBy("d1").agg(F.sum("links").alias("links"))
    nodes = nodes.join(counts, "d1", "left").select("d1", "rep", "part", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    found = (classes.select("_id", "rep", "d1").distinct().join(nodes, ["d1", "rep"])
             .groupBy("_id").agg(F.min("part").alias("component_id"), F.sum("links").alias("n_links")))
    return described.join(found, "_id", "left").select(F.col("_id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "_id").alias("component_id"),
                                                       F.coalesce("n_links", F.lit(0)).alias("n_links"))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, and the number of links of each."""
    return linked_documents(spark, read_table(spark, folder, "documents"))
