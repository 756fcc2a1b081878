"""Near-duplicate documents by SimHash fingerprints, searched with a pigeonring filter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from surveyspark.functions.sqltext import ident
from surveyspark.llm.components import connected_components
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize

SEED = 42
#: Shingles whose bits are unpacked at once; bounds the memory a very long text takes.
BLOCK = 1 << 16
SEGMENTS = 4
SEGMENT_BITS = 16
PART = 4096  #: fingerprints of one key that a task compares with the others at once


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of a text as a signed integer.

    ASCII letters are lower-cased and words are runs of anything but ASCII white
    space.  Every run of ``words`` words, repeats included, votes with the bits of
    its XXH64; a bit is set if more than half of the votes set it.  A shorter text
    is one shingle; a null text or one without words gives 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], SEED) for i, j in spans), dtype="<u8", count=n)
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[i:i + BLOCK].view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, computed in Arrow batches from whole texts."""
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return source.mapInArrow(run, f"doc_id {kind}, fingerprint long")


def fingerprint_groups(classes: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(id, component_id)`` for distinct fingerprints ``(id, fingerprint, copies)``.

    The 64 bits form a ring of four segments.  If two fingerprints differ in at
    most ``max_bits`` bits, some segment starts a chain in which the first k
    segments together differ in at most ``k * max_bits / 4`` bits, for every k.
    For up to three bits the first segment is therefore equal and the second
    differs in one bit at most, so one of its halves is equal too: the join key is
    those 24 bits.  The rest of the chain is tested before the full distance.

    A text with thousands of slightly changed versions gives a key with thousands
    of fingerprints.  So each key first links its members to its most copied
    fingerprint alone.  Then only fingerprints outside a key's largest group are
    compared with the others, as every link between two groups has such an end.
    Every link still joins its two groups.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("the segments admit distances of 1 to 3 bits")
    spark = classes.sparkSession
    keys = F.explode(F.array(*[_key(start, half) for start in range(SEGMENTS) for half in range(2)]))
    keyed = classes.select("id", "fingerprint", "copies", keys.alias("key"))
    centres = (keyed.groupBy("key").agg(F.max(F.struct("copies", "fingerprint", "id")).alias("c"), F.count("*").alias("n"))
               .where("n > 1").select("key", F.col("c.id").alias("b"), F.col("c.fingerprint").alias("fb")))
    stars = (keyed.select("key", F.col("id").alias("a"), F.col("fingerprint").alias("fa")).join(centres, "key")
             .where(_near(F.col("fa"), F.col("fb"), max_bits)))
    first = connected_components(stars)
    grouped = materialize(_named(classes, first), new_work_dir(spark, "groups"))

    pairs = _between_groups(grouped.select("component_id", "fingerprint", keys.alias("key")))
    rest = connected_components(pairs.where((F.col("a") != F.col("b")) & _near(F.col("fa"), F.col("fb"), max_bits)))
    return (grouped.join(rest, grouped["component_id"] == rest["node"], "left")
            .select("id", "fingerprint", F.coalesce("component", "component_id").alias("component_id")))


def _between_groups(keyed: DataFrame) -> DataFrame:
    """``(a, fa, b, fb)``: under each key, the fingerprints outside its largest group with all others.

    A key with one group gives no pair, and a large key is dealt out in parts.
    """
    sizes = keyed.groupBy("key", "component_id").agg(F.count("*").alias("n"))
    mixed = (sizes.groupBy("key").agg(F.max(F.struct("n", "component_id")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("groups"))
             .where("groups > 1").select("key", F.col("top.component_id").alias("largest"), F.ceil(F.col("n") / PART).cast("int").alias("parts")))
    keyed = materialize(keyed.join(mixed, "key"), new_work_dir(keyed.sparkSession, "keys"))
    a = keyed.where("component_id <> largest").select(
        "key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("component_id").alias("a"), F.col("fingerprint").alias("fa"))
    b = keyed.select("key", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int").alias("part"),
                     F.col("component_id").alias("b"), F.col("fingerprint").alias("fb"))
    return a.join(b, ["key", "part"]).select("a", "fa", "b", "fb")


def _named(classes: DataFrame, found: DataFrame) -> DataFrame:
    return (classes.join(found, classes["id"] == found["node"], "left")
            .select("id", "fingerprint", F.coalesce("component", "id").alias("component_id")))


def _near(fa: Column, fb: Column, max_bits: int) -> Column:
    """Some chain of segments keeps its budgets, and the whole distance is at most ``max_bits``."""
    differ = fa.bitwiseXOR(fb)
    chains = F.lit(False)
    for start in range(SEGMENTS):
        holds, total = F.lit(True), F.lit(0)
        for k in range(1, SEGMENTS):
            total = total + F.bit_count(_segment(differ, start + k - 1))
            holds = holds & (total <= k * max_bits // SEGMENTS)
        chains = chains | holds
    return chains & (F.bit_count(differ) <= max_bits)


def _segment(value: Column, index: int) -> Column:
    return F.shiftrightunsigned(value, SEGMENT_BITS * (index % SEGMENTS)).bitwiseAND(F.lit(0xFFFF))


def _key(start: int, half: int) -> Column:
    fp = F.col("fingerprint")
    part = F.shiftright(_segment(fp, start + 1), 8 * half).bitwiseAND(F.lit(0xFF))
    return F.lit((start * 2 + half) << 24) + F.shiftleft(_segment(fp, start), 8) + part


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                   max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    Fingerprints that differ in ``max_bits`` bits or fewer are linked, and
    ``component_id`` is the smallest id reachable over links.  Copies share a
    fingerprint and meet the search as one class, so a large group of copies adds
    no pairs.  Texts without words share fingerprint 0 and are linked like any
    other.  Repeated ids stay repeated rows; a null id takes part through its
    fingerprint and its component is null only if no other row has that fingerprint.
    """
    spark = docs.sparkSession
    rows = materialize(fingerprints(docs, id_col, text_col, words), new_work_dir(spark, "fingerprints"))
    classes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    classes = materialize(classes, new_work_dir(spark, "fingerprints"))
    named = fingerprint_groups(classes.where("id is not null"), max_bits)
    return (rows.join(named.select("fingerprint", "component_id"), "fingerprint", "left")
            .select("doc_id", "fingerprint", "component_id"))


def without_near_copies(docs: DataFrame, text_col: str = "text", words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of every group of near copies, columns unchanged.

    Rows are numbered and written first, so repeated or null ids do no harm; the
    first row of a group stays.
    """
    spark = docs.sparkSession
    named = docs.select(F.struct(*[F.col(ident(c)) for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row"))
    named = materialize(named, new_work_dir(spark, "numbered"))
    groups = simhash_groups(named.select("row", F.col("doc").getField(text_col).alias("text")), "row", "text", words, max_bits)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row"))
    return named.join(copies, "row", "left_anti").select("doc.*")
