"""Finds credentials in texts: known formats, and random strings by character Markov models."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize

#: Known formats as (kind, text before the secret, secret, least length of the secret), in report order.
FORMATS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 8),
    ("access", "", r"AKIA[A-Z0-9]{12,}", 16),
    ("hex", "", r"[0-9a-f]{32,}", 32),
)
#: Strings that the Markov models judge.
RANDOM = ("random", "", r"[A-Za-z0-9+/_-]{16,}", 16)
#: Words that serve as examples of ordinary identifiers.
IDENTIFIER = r"[A-Za-z0-9_]{6,}"
#: Nats by which a string must favour the model of random strings.
THRESHOLD = 12.0
FIRST, SYMBOLS = 32, 96  # the models' alphabet: printable ASCII


def _parts(text: Column, before: str, secret: str) -> Column:
    """The text cut at each leftmost match: plain text, then ``before U+0002 secret U+0003 plain`` per match."""
    plain = F.translate(F.coalesce(text, F.lit("")), "\x01\x02\x03", "\x04\x04\x04")  # same length, in no format
    return F.split(F.regexp_replace(plain, f"({before})({secret})", "\x01$1\x02$2\x03"), "\x01")


def _secret(part: Column) -> Column:
    return F.substring_index(F.substring_index(part, "\x03", 1), "\x02", -1)


def _spans(parts: Column, order: int, kind: str, keep) -> Column:
    """``(start, order, kind, end)`` of the matches whose secret passes ``keep``; code points, end exclusive."""
    none = F.array().cast("array<struct<start:int,ord:int,kind:string,end:int>>")
    start = F.struct(F.char_length(parts[0]).alias("at"), none.alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(F.substring_index(part, "\x03", 1)) - 1
        span = F.struct(state["at"].alias("start"), F.lit(order).alias("ord"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct((state["at"] + F.char_length(part) - 2).alias("at"),
                        F.when(keep(_secret(part)), F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    return F.when(F.size(parts) > 1, F.aggregate(F.slice(parts, 2, F.size(parts)), start, step, lambda s: s["found"])
                  ).otherwise(none)


def train_markov(samples: DataFrame, text_col: str = "text", secret_col: str = "is_secret") -> list[float]:
    """Log-likelihood ratio of each pair of characters, random strings against ordinary ones.

    Counts character pairs over all ``samples`` in one aggregate, adds one to each
    and compares the two first-order models.  The list has ``SYMBOLS ** 2`` entries,
    whatever the size of the samples.  Without samples of both kinds every ratio is 0.
    """
    pairs = (samples.where(samples[text_col].isNotNull() & samples[secret_col].isNotNull())
             .select(samples[secret_col].alias("y"), F.explode(_pairs(samples[text_col])).alias("pair")).where("pair is not null"))
    counts = ([1.0] * SYMBOLS ** 2, [1.0] * SYMBOLS ** 2)
    for row in pairs.groupBy("y", "pair").count().collect():  # at most 2 * SYMBOLS ** 2 rows
        counts[int(row["y"])][row["pair"]] += row["count"]
    if any(sum(c) == SYMBOLS ** 2 for c in counts):
        return [0.0] * SYMBOLS ** 2
    out = []
    for a in range(0, SYMBOLS ** 2, SYMBOLS):
        ordinary, random = (sum(c[a:a + SYMBOLS]) for c in counts)
        out += [math.log(counts[1][n] / random) - math.log(counts[0][n] / ordinary) for n in range(a, a + SYMBOLS)]
    return out


def _pairs(text: Column) -> Column:
    """Index of each character and the next one as a pair; null outside the alphabet and after the last character."""
    codes = F.transform(F.split(text, ""), lambda c: F.ascii(c) - FIRST)
    known = lambda c: c.between(0, SYMBOLS - 1)
    return F.zip_with(codes, F.slice(codes, 2, F.greatest(F.char_length(text) - 1, F.lit(0))),
                      lambda a, b: F.when(known(a) & known(b), a * SYMBOLS + b))


def markov_score(text: Column, ratios: list[float]) -> Column:
    """Summed log-likelihood ratio of a string's character pairs, in time proportional to its length."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    return F.aggregate(_pairs(text), F.lit(0.0), lambda s, pair: s + F.coalesce(F.get(table, pair), F.lit(0.0)))


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(text, is_secret)`` from documents with secrets of a known format.

    Those secrets are the random strings; the words around them, outside every
    format, are the ordinary identifiers.
    """
    text = docs[text_col]
    secrets = F.concat(*[F.transform(F.slice(p := _parts(text, before, secret), 2, F.size(p)), _secret)
                         for _, before, secret, _ in FORMATS])
    secrets = F.filter(secrets, lambda s: F.char_length(s) >= 16)
    rest = text
    for _, before, secret, _ in FORMATS:
        rest = F.regexp_replace(rest, f"{before}{secret}", " ")
    known = docs.where(text.rlike("|".join(f"{before}{secret}" for _, before, secret, _ in FORMATS)))
    both = known.select(secrets.alias("secrets"), F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0)).alias("words"))
    return (both.select(F.explode("secrets").alias("text"), F.lit(True).alias("is_secret")).distinct()
            .union(both.select(F.explode("words").alias("text"), F.lit(False).alias("is_secret"))))


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", threshold: float = THRESHOLD,
                 spans_col: str = "secret_spans") -> DataFrame:
    """``docs`` with an array of ``(start, ord, kind, end)`` spans, by start and then kind.

    Known formats are matched leftmost and non-overlapping per kind; a match whose
    secret is too short is dropped.  Runs of 16 or more letters, digits and
    ``+/_-`` are added as kind ``random`` where ``markov_score`` reaches
    ``threshold``, also inside a span of another kind.  Null and empty texts have
    no spans.  A column of ``docs`` named ``spans_col`` is replaced.
    """
    found = [_spans(_parts(docs[text_col], before, secret), n, kind, lambda s, least=least: F.char_length(s) >= least)
             for n, (kind, before, secret, least) in enumerate(FORMATS)]
    kind, before, secret, _ = RANDOM
    found.append(_spans(_parts(docs[text_col], before, secret), len(FORMATS), kind,
                        lambda s: markov_score(s, ratios) >= threshold))
    return docs.withColumn(spans_col, F.array_sort(F.concat(*found)))


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts by known format, a digest of those spans and a list of all spans."""
    ratios = train_markov(labelled_samples(docs, text_col))
    spans = find_secrets(docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text")), ratios)
    spans = materialize(spans.select("doc_id", "secret_spans"), new_work_dir(docs.sparkSession, "secrets"))
    listed = lambda a: F.array_join(F.transform(a, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secret_spans", lambda s: s["ord"] < len(FORMATS))
    kinds = F.transform("secret_spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == kind)).cast("long").alias(f"n_{kind}") for kind, *_ in FORMATS]
    return spans.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secret_spans")).alias("spans"))
