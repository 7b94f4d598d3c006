r"""Fingerprints that can be subtracted: invertible sketches of the sentences of a text.

Each sentence digest goes into one cell of each of three rows of cells; a cell holds a count, the exclusive
or of its digests and that of their checks.  Cell by cell, the sketch of one version minus that of another
leaves only the sentences that differ.  A cell with one digest left gives it away, which frees other cells.

A fingerprint is such a sketch with few cells, however long the text, written as text.  Two stored ones give
away about forty differing sentences.  If digests remain after some rounds of peeling, both texts are sketched
again with more cells.

A sentence ends with its marks or its line, so an inserted one changes no other.  The main path uses built-in expressions only.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.texts import read_table
from fleetlens.operators.sequence import previous_row
from fleetlens.session import scratch_path

SENTENCE = r"[^.!?\n]++[.!?]*+"
ROWS = 3
#: Cells in each row of a fingerprint; a square, as digests are shared out in two equal steps.
WIDTH = 16
PASSES = 4
BUCKET_DOCUMENTS = 1000
#: Ranges of equally many ids, within which ids are cut by equal width.
ID_QUANTILES = 64
#: Digests that one task sketches and peels at a time, so that their cells fit in its memory.
TASK_DIGESTS = 150_000


def sentence_digests(text: Column) -> Column:
    """Distinct digests of the sentences of a text that hold more than blanks; equal sentences count once."""
    found = F.filter(F.regexp_extract_all(text, F.lit(SENTENCE), F.lit(0)), lambda p: p.rlike(r"[^\x20\x09-\x0D]"))
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(F.trim(p))))


def _cell(digest: Column, row: Column | int, size: Column, attempt: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(row) if isinstance(row, int) else row, F.lit(attempt)), size)


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(-1))


def sketch(digests: Column) -> Column:
    """The cells of a fingerprint, row by row: structs of count ``n``, digests ``d`` and checks ``c``."""
    step = int(WIDTH ** 0.5)
    steps = F.array(*[F.lit(k) for k in range(step)])
    xor = lambda entries, name: F.aggregate(entries, F.lit(0).cast("long"), lambda a, e: a.bitwiseXOR(e[name]))
    rows = []
    for row in range(ROWS):
        placed = F.transform(digests, lambda d: F.struct(_cell(d, row, F.lit(WIDTH), 0).alias("cell"), d.alias("d"), _check(d).alias("c")))
        coarse = F.transform(steps, lambda k: F.filter(placed, lambda e: F.floor(e["cell"] / step) == k))
        fine = F.flatten(F.transform(coarse, lambda part: F.transform(steps, lambda k: F.filter(part, lambda e: e["cell"] % step == k))))
        rows.append(F.transform(fine, lambda es: F.struct(F.size(es).cast("long").alias("n"), xor(es, "d").alias("d"), xor(es, "c").alias("c"))))
    return F.concat(*rows)


def fingerprint(cells: Column) -> Column:
    """A sketch as text: ``count:digests:checks`` of each cell in hexadecimal, nothing for an empty cell."""
    return F.array_join(F.transform(cells, lambda c: F.when(c["n"] == 0, "").otherwise(F.concat_ws(":", F.hex(c["n"]), F.hex(c["d"]), F.hex(c["c"])))), " ")


def stored_sketch(text: Column) -> Column:
    """The cells that :func:`fingerprint` wrote."""
    number = lambda part: F.coalesce(F.conv(part, 16, -10).cast("long"), F.lit(0).cast("long"))
    return F.transform(F.transform(F.split(text, " "), lambda t: F.split(t, ":")),
                       lambda p: F.struct(*[number(F.get(p, F.lit(i))).alias(c) for i, c in enumerate(("n", "d", "c"))]))


def _subtracted_cells(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """What is left of sketch ``a`` without sketch ``b``, one row for each cell that still holds something."""
    left = F.zip_with("a", "b", lambda x, y: F.struct((x["n"] - y["n"]).alias("n"), x["d"].bitwiseXOR(y["d"]).alias("d"), x["c"].bitwiseXOR(y["c"]).alias("c")))
    cells = pairs.select(*keys, F.posexplode(left).alias("at", "cell")).where("cell.n != 0 or cell.d != 0 or cell.c != 0")
    return cells.select(*keys, F.lit(WIDTH).cast("long").alias("size"), F.floor(F.col("at") / WIDTH).cast("int").alias("row"), (F.col("at") % WIDTH).cast("long").alias("cell"),
                        "cell.n", "cell.d", "cell.c", F.lit(0).cast("long").alias("out"))


def _larger_cells(pairs: DataFrame, keys: list[str], attempt: int) -> DataFrame:
    """Digests ``a`` and, negated, ``b`` in as many cells a row as there are digests, doubled with every further attempt."""
    size = F.pow(2, F.ceil(F.log2(F.greatest(F.size("a") + F.size("b"), F.lit(4)))) + attempt - 1).cast("long")
    signed = F.concat(F.transform("a", lambda d: F.struct(d.alias("d"), F.lit(1).alias("n"))), F.transform("b", lambda d: F.struct(d.alias("d"), F.lit(-1).alias("n"))))
    entries = pairs.select(*keys, size.alias("size"), F.explode(signed).alias("e")).select(
        *keys, "size", "e.*", F.explode(F.array(*[F.lit(r) for r in range(ROWS)])).alias("row"))
    return entries.select(*keys, "size", "row", _cell(F.col("d"), F.col("row"), F.col("size"), attempt).alias("cell"),
                          F.col("n").cast("long"), F.col("d"), _check(F.col("d")).alias("c"), F.lit(0).cast("long").alias("out"))


def _peeled(rows: DataFrame, keys: list[str], attempt: int, listed: bool) -> DataFrame:
    """Per pair: ``differing``, the number of digests that peeling recovered, and ``stuck``, the cells that still hold some.

    ``rows`` are cells, or parts of them, partitioned by ``keys``; pairs without any are left out.  If ``listed``, the
    recovered digests are returned as ``only_a`` and ``only_b``.
    """

    def summed(rows: DataFrame) -> DataFrame:
        cells = rows.groupBy(*keys, "size", "row", "cell").agg(F.sum("n").alias("n"), F.bit_xor("d").alias("d"), F.bit_xor("c").alias("c"), F.sum("out").alias("out"))
        return cells.where("n != 0 or d != 0 or c != 0 or out != 0")

    cells = summed(rows)
    # One row of cells is peeled at a time: a digest has one cell in it, so none is taken out twice.
    for turn in range(PASSES * ROWS):
        here = turn % ROWS
        pure = (F.col("row") == here) & (F.abs("n") == 1) & (F.col("c") == _check(F.col("d")))
        zero = F.lit(0).cast("long")
        item = lambda row, cell, n, d, c, out: F.struct(row.alias("row"), cell.alias("cell"), n.alias("n"), d.alias("d"), c.alias("c"), out.alias("out"))
        taken = [item(F.lit(r), _cell(F.col("d"), r, F.col("size"), attempt), -F.col("n"), F.col("d"), F.col("c"), zero) for r in range(ROWS) if r != here]
        one = F.lit(1).cast("long")
        # A recovered digest that is wanted keeps a cell of its own.
        found = item(F.lit(-1), F.col("d"), F.col("n"), F.col("d"), zero, one) if listed else item(F.lit(-1), zero, zero, zero, zero, one)
        stay = F.array(item(*[F.col(c) for c in ("row", "cell", "n", "d", "c", "out")]))
        cells = summed(cells.select(*keys, "size", F.inline(F.when(pure, F.array(found, *taken)).otherwise(stay))))
    sides = [F.collect_list(F.when((F.col("row") < 0) & (F.col("n") == n), F.col("d"))).alias(c) for c, n in (("only_a", 1), ("only_b", -1))]
    return cells.groupBy(*keys).agg(F.sum("out").alias("differing"), F.sum(F.when(F.col("row") >= 0, 1).otherwise(0)).alias("stuck"), *(sides if listed else []))


def differences(prints: DataFrame, keys: list[str], listed: bool = True) -> DataFrame:
    """What two stored fingerprints of each pair, ``a`` and ``b``, tell of their texts.

    ``only_a`` and ``only_b`` are the digests that peeling recovers, ``differing`` their number, and ``stuck`` is 0 if
    there are no others.  Pairs of equal fingerprints are left out.  ``keys`` are distinct.
    """
    return _peeled(_subtracted_cells(prints.select(*keys, *[stored_sketch(F.col(c)).alias(c) for c in ("a", "b")]).repartition(*keys), keys), keys, 0, listed)


def _subtracted(spark: SparkSession, pairs: DataFrame, keys: list[str], listed: bool) -> DataFrame:
    """What :func:`_peeled` recovers of every pair; those that get stuck as fingerprints are sketched again with more cells."""
    done, open_pairs, attempt = None, pairs, 0
    both = F.size("a") + F.size("b")
    # Each pair of fingerprints has as many cells; larger sketches grow with their digests.
    digests = pairs.agg(F.sum(F.least(both, F.lit(2 * WIDTH)))).first()[0]
    while True:
        spread = open_pairs.repartition(max(1, -(-(digests or 0) // TASK_DIGESTS)), *keys)
        cells = _larger_cells(spread, keys, attempt) if attempt else _subtracted_cells(spread.select(*keys, *[sketch(F.col(c)).alias(c) for c in ("a", "b")]), keys)
        path = scratch_path(spark, "peeled")
        _peeled(cells, keys, attempt, listed).write.parquet(path)
        found = spark.read.parquet(path)
        solved = found.where("stuck = 0").drop("stuck")
        done = solved if done is None else done.unionByName(solved)
        stuck = found.where("stuck > 0").select(*keys)
        # Only the numbers of digests are shuffled for their sum, which is null when no pair is stuck.
        digests = pairs.select(*keys, both.alias("both")).join(stuck, keys, "left_semi").agg(F.sum("both")).first()[0]
        if digests is None:
            return done
        open_pairs, attempt = pairs.join(stuck, keys, "left_semi"), attempt + 1


def differing_sentences(spark: SparkSession, pairs: DataFrame, keys: list[str]) -> DataFrame:
    """The digests that only one text of each pair has, ``only_a`` and ``only_b``; see :func:`likeness` for ``pairs``."""
    none = F.array().cast("array<long>")
    found = pairs.select(*keys).join(_subtracted(spark, pairs, keys, listed=True), keys, "left")
    return found.select(*keys, *[F.coalesce(c, none).alias(c) for c in ("only_a", "only_b")])


def likeness(spark: SparkSession, pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per pair ``differing``, the sentences that only one text has, and ``near``, shared ones over all (0 to 1).

    ``pairs`` is a stored table with distinct ``keys`` and two arrays of distinct digests, ``a`` and ``b``.
    Both come from the fingerprints of the two texts, and from larger sketches where those cannot be peeled.  Two texts
    without sentences are alike.
    """
    total = F.col("total")
    out = pairs.select(*keys, (F.size("a") + F.size("b")).alias("total")).join(_subtracted(spark, pairs, keys, listed=False), keys, "left")
    out = out.withColumn("differing", F.coalesce("differing", F.lit(0)))
    return out.select(*keys, "differing", F.coalesce(F.try_divide(total - F.col("differing"), total + F.col("differing")), F.lit(1.0)).alias("near"))


def with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, ``_text`` and ``_next``, the text of the document with the next larger id; the last gets the first.

    ``_range`` and ``_n`` identify a row.  Null texts are empty and null ids the smallest; rows with one id follow each other by their texts.  Ids
    are cut at quantiles, then into ranges of some thousand documents, which are ordered side by side; only the first
    text of each range crosses over.
    """
    rows = docs.select(F.coalesce(F.col(id_column), F.lit(-(1 << 62))).cast("long").alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    shares = F.array(*[F.lit(k / ID_QUANTILES) for k in range(ID_QUANTILES + 1)])
    n, cuts = rows.where(F.col("_id") > -(1 << 62)).agg(F.count("_id"), F.percentile_approx("_id", shares)).first()
    # A range is the number of its quantile and, within that, of its slice of equal width.
    place = F.lit(-1).cast("long")
    for k, (low, high) in enumerate(itertools.pairwise(cuts or [])):
        width = min(max(1, (high - low) * ID_QUANTILES * BUCKET_DOCUMENTS // n), (1 << 63) - 1)
        place = F.when(F.col("_id") >= low, F.expr(f"{k << 40}L + (_id div {width}L) - ({low}L div {width}L)")).otherwise(place)
    rows = rows.withColumn("_range", place)
    order = Window.partitionBy("_range").orderBy("_id", "_text")
    led = rows.select("*", F.lead("_text").over(order).alias("_following"), F.row_number().over(order).alias("_n"))
    ranges = rows.select("_range").distinct()
    last = ranges.agg(F.max("_range")).first()[0]
    before = previous_row(ranges, [], ["_range"], ["_range"], F.expr(f"_range div {BUCKET_DOCUMENTS}"))
    target = before.select("_range", F.coalesce("prev__range", F.lit(last)).cast("long").alias("_to"))
    firsts = (led.where("_n = 1").select("_range", F.col("_text").alias("_first")).join(target, "_range")
              .select(F.col("_to").alias("_range"), "_first"))
    null_id = F.when(F.col("_id") > -(1 << 62), F.col("_id")).alias(id_column)
    return led.join(firsts, "_range", "left").select("_range", "_n", null_id, "_text", F.coalesce("_following", "_first").alias("_next"))


def fingerprinted_edits(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint of every text and of its edited version, and how near the text is to that and to the next text.

    The edited version has its last half replaced by as much of the next document's start.  See
    :func:`with_next` for nulls, repeated ids and the order; other columns are left out.
    """
    texts = with_next(docs, id_column, text_column)
    n = F.char_length("_text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left(F.col("_text"), n - half), F.left(F.col("_next"), half))
    path = scratch_path(spark, "sketched")
    (texts.select("_range", "_n", id_column, n.cast("long").alias("n_chars"), "_text", "_next", edited.alias("_edited"))
     .select("_range", "_n", id_column, "n_chars", F.sha2(F.encode("_edited", "UTF-8"), 256).alias("edited_sha256"),
             *[sentence_digests(F.col(c)).alias(c) for c in ("_text", "_edited", "_next")])
     .write.parquet(path))
    sketched = spark.read.parquet(path)
    pair = lambda kind, b: F.struct(F.lit(kind).alias("kind"), F.col("_text").alias("a"), F.col(b).alias("b"))
    near = likeness(spark, sketched.select("_range", "_n", F.inline(F.array(pair("edited", "_edited"), pair("next", "_next")))), ["_range", "_n", "kind"])
    near = near.groupBy("_range", "_n").agg(*[F.max(F.when(F.col("kind") == k, F.col("near"))).alias(f"near_{k}") for k in ("edited", "next")])
    # Digests take less room in the shuffle than the fingerprints that they make.
    joined = sketched.drop("_next").join(near, ["_range", "_n"])
    return joined.select(id_column, "n_chars", "edited_sha256", fingerprint(sketch(F.col("_text"))).alias("fingerprint"),
                         fingerprint(sketch(F.col("_edited"))).alias("edited_fingerprint"), "near_edited", "near_next")


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, compared by what their sketches leave over."""
    return fingerprinted_edits(spark, read_table(spark, folder, "documents"))
