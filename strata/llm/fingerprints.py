"""Document fingerprints that tell how much two versions share: invertible Bloom lookup sketches of passages.

A text's passages (paragraphs, cut at sentence ends, and long ones also after words that their hash picks, so that an edit
moves no cut elsewhere) are hashed to digests, and each digest is XORed into three
cells of a small table. XORing the tables of two versions cancels what they share. A cell left with a single
digest gives it away, since a digest carries its own checksum; taking it out of its other cells frees more of
them, until the differing digests are all recovered. Where a table proves too small, larger ones follow.

All of it is built from Spark's array functions, so it runs inside the JVM next to the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import small_side

ROWS_PER_BLOCK = 4000
PASSAGES_PER_TABLE = 14.0
_BREAK = r"(?<=[.!?])\s+|(?<=[\u3002\uff01\uff1f\u0964])|\n"  # also after full stops of East Asian and Indic scripts
_LONG = 300  # characters from which a passage is cut further, after about every eighth word
_CELLS = 8  # in each of three parts of a table
_CHECK_BITS = (1 << 24) - 1


def passages(text: Column) -> Column:
    """Distinct digests of a text's passages: 40 bits of hash followed by a 24-bit checksum of them."""
    def pieces(passage: Column) -> Column:
        marked = F.transform(F.split(passage, " "), lambda w: F.when(
            F.xxhash64(w).bitwiseAND(F.lit(7)) == 0, F.concat(w, F.lit("\n"))).otherwise(w))
        return F.when(F.length(passage) < _LONG, F.array(passage)).otherwise(F.split(F.array_join(marked, " "), "\n"))

    hashes = F.transform(F.filter(F.flatten(F.transform(F.split(text, _BREAK), pieces)), lambda p: p != ""),
                         lambda p: F.shiftrightunsigned(F.xxhash64(p), 24))
    return F.array_distinct(F.transform(hashes, lambda h: F.shiftleft(h, 24).bitwiseOR(_check(h))))


def _check(h: Column) -> Column:
    return F.xxhash64(h).bitwiseAND(F.lit(_CHECK_BITS))


def _bits(digest: Column, first: int, mask: int) -> Column:
    return F.shiftrightunsigned(digest, first).bitwiseAND(F.lit(mask))


def _xor(digests: Column, start: Column) -> Column:
    return F.aggregate(digests, start, lambda x, y: x.bitwiseXOR(y))


def _numbers(n: int | Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), (F.lit(n) if isinstance(n, int) else n).cast("long") - 1)


def sketch(digests: Column) -> Column:
    """The table of some digests: three parts of eight cells; each digest is in one cell of each part."""
    def part(first_bit: int) -> Column:
        return F.transform(_numbers(_CELLS), lambda place: _xor(
            F.filter(digests, lambda d: _bits(d, first_bit, 7) == place), F.lit(0).cast("long")))
    return F.concat(part(24), part(27), part(30))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _subtract(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))


def peel(cells: Column) -> Column:
    """How many digests a difference of two tables holds, or null if it cannot be taken apart."""
    def single(cell: Column) -> Column:
        return (cell != 0) & (_check(F.shiftrightunsigned(cell, 24)) == cell.bitwiseAND(F.lit(_CHECK_BITS)))

    def state(cells: Column, found: Column) -> Column:
        return F.struct(cells.alias("cells"), F.array_distinct(F.filter(cells, single)).alias("alone"),
                        found.alias("found"))

    def step(last: Column, _: Column) -> Column:
        rest = _once(_subtract(last.cells, sketch(last.alone)),
                     lambda cells: state(cells, last.found + F.size(last.alone)))
        return F.when(F.size(last.alone) == 0, last).otherwise(rest)

    return _once(cells, lambda cells: F.aggregate(
        _numbers(12), state(cells, F.lit(0)), step,
        lambda last: F.when(F.forall(last.cells, lambda c: c == 0), last.found)))


def _dealt(digests: Column, width: Column) -> Column:
    """Deal digests by hash to width * width lists, in two steps so that long texts cost little more."""
    rows = F.transform(_numbers(width), lambda i: F.filter(digests, lambda d: _bits(d, 33, 0x7FFF) % width == i))
    return F.flatten(F.transform(rows, lambda row: F.transform(
        _numbers(width), lambda i: F.filter(row, lambda d: _bits(d, 48, 0x7FFF) % width == i))))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0), lambda a, b: a + b)


def _differing(left: Column, right: Column) -> Column:
    """Differing digests of two short lists: by one table each, then by four, then by the digests themselves."""
    def by_table(a: Column, b: Column) -> Column:
        return peel(_subtract(sketch(a), sketch(b)))

    def quarters(digests: Column) -> Column:
        return F.transform(_numbers(4), lambda i: F.filter(
            digests, lambda d: F.xxhash64(F.lit(1), d).bitwiseAND(F.lit(3)) == i))

    return F.coalesce(by_table(left, right), _total(F.zip_with(quarters(left), quarters(right), lambda a, b: F.coalesce(
        by_table(a, b), F.size(F.array_except(a, b)) + F.size(F.array_except(b, a))))))


def differing_passages(left: Column, right: Column, left_sketch: Column, right_sketch: Column) -> Column:
    """How many passages only one of two texts has.

    The fixed-size fingerprints are tried first. If they hold too many differences, the passages are dealt to as many
    tables as their number asks for, and each table that fails is replaced by larger ones.
    """
    width = F.ceil(F.sqrt((F.size(left) + F.size(right)) / PASSAGES_PER_TABLE))
    tables = _once(width, lambda width: F.zip_with(_dealt(left, width), _dealt(right, width), _differing))
    return F.coalesce(
        F.when(F.abs(F.size(left) - F.size(right)) <= 3 * _CELLS, peel(_subtract(left_sketch, right_sketch))),
        _total(tables))


def likeness(left: Column, right: Column, differing: Column) -> Column:
    """Share of passages that two texts have in common, from 0 to 1; 1 for two texts without passages."""
    total = F.size(left) + F.size(right)
    return F.when(total == 0, 1.0).otherwise((total - differing) / (total + differing))


def with_next_text(documents: DataFrame) -> DataFrame:
    """Each document with the text of the next one by descending doc_id; the first one follows the last.

    Returns (doc_id, text, next_text), null texts as empty. Documents are dealt to blocks by ranges of doc_id;
    the first document of a block is also sent to the block before, so no task sorts more than a block and texts
    are shuffled once.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = max(1, documents.select("doc_id").count() // ROWS_PER_BLOCK)
    bounds = documents.select(F.col("doc_id").cast("double")).approxQuantile(
        "doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    splits = [float("-inf"), *sorted({0.0, *bounds}), float("inf")]
    place = Bucketizer(splits=splits, inputCol="_id", outputCol="block", handleInvalid="keep")
    blocked = lambda df: place.transform(df.withColumn("_id", F.col("doc_id").cast("double"))).drop("_id")
    # the largest id of each block, and the block above it, to which its document is sent
    heads = blocked(documents.select("doc_id")).groupBy("block").agg(F.max("doc_id").alias("head"))
    order = Window.orderBy("block")
    above = heads.select(F.col("head"), F.coalesce(F.lead("block").over(order), F.min("block").over(
        Window.partitionBy())).alias("to_block"))
    copies = (texts.join(small_side(above), F.col("doc_id") == F.col("head"))
              .select("doc_id", "text", F.col("to_block").alias("block"), F.lit(True).alias("copy")))
    within = Window.partitionBy("block").orderBy("copy", F.desc("doc_id"))
    return (blocked(texts).select("doc_id", "text", "block", F.lit(False).alias("copy")).union(copies)
            .withColumn("next_text", F.coalesce(F.lead("text").over(within), F.lit("")))
            .where(~F.col("copy")).select("doc_id", "text", "next_text"))


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare.

    The edited text has its last floor(n_chars / 2) code points replaced by the first as many (or all) of the next
    document's. Returns one row per input row: (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next). The last two are the likeness to the edited text and to the next document. A null
    text counts as empty. Rows without doc_id come after all others.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    texts = with_next_text(documents).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)))
    digests = texts.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *[passages(F.col(c)).alias(f"{c}_digests") for c in ("text", "edited", "next_text")])
    sketched = digests.select("*", *[sketch(F.col(f"{c}_digests")).alias(c) for c in ("text", "edited", "next_text")])
    written = lambda cells: F.array_join(F.transform(cells, lambda c: F.hex(c)), ".")
    own = F.col("text_digests")
    compared = sketched.select("*", *[
        differing_passages(own, F.col(f"{c}_digests"), F.col("text"), F.col(c)).alias(f"{c}_differing")
        for c in ("edited", "next_text")])  # columns of their own, so that each is worked out once
    near = lambda c: likeness(own, F.col(f"{c}_digests"), F.col(f"{c}_differing"))
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", written("text").alias("fingerprint"),
        written("edited").alias("edited_fingerprint"), near("edited").alias("near_edited"),
        near("next_text").alias("near_next"))
