"""Counts the tokens that a unigram tokenizer would make of each text."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from surveyspark.llm.words import slices

SPACE = "▁"  #: stands for the space before a word in the vocabulary
_WORD = re.compile(r" ?\S+|\s")


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model file with unigram scores.

    A unigram model has log-probabilities, which are kept.  A merge-based model
    only ranks its pieces; piece number r then gets the log-probability that Zipf's
    law gives rank r.  Control and byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [n for n in range(model.get_piece_size())
              if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n) or model.is_unused(n))]
    scores = [model.get_score(n) for n in usable]
    if all(float(s).is_integer() for s in scores):
        total = sum(1 / r for r in range(1, len(usable) + 1))
        ranked = sorted(range(len(usable)), key=lambda i: -scores[i])
        for rank, i in enumerate(ranked, 1):
            scores[i] = -math.log(rank * total)
    return {model.id_to_piece(n): s for n, s in zip(usable, scores)}


def count_pieces(words: Iterable[str], pieces: Mapping[str, float]) -> dict[str, int]:
    """Number of tokens in the likeliest segmentation of each distinct word.

    Sorted words are walked as the paths of a trie: the best score and token count
    at every position of a word's beginning are kept on a stack, and a word resumes
    where it parts from the one before it, so a shared beginning is scored once.  A
    character that no piece covers costs ten nats more than the worst piece and
    counts as its UTF-8 bytes.  Of equal scores the one with the longer last piece wins.
    """
    longest = max(map(len, pieces), default=1)
    unknown = min(pieces.values(), default=0.0) - 10.0
    get = pieces.get
    score, count, out, before = [0.0], [0], {}, ""
    for word in sorted(set(words)):
        shared = 0
        for a, b in zip(word, before):
            if a != b:
                break
            shared += 1
        del score[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            best, tokens = score[end - 1] + unknown, count[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                own = get(word[start:end])
                if own is not None and score[start] + own >= best:
                    best, tokens = score[start] + own, count[start] + 1
            score.append(best)
            count.append(tokens)
        out[word] = count[-1]
        before = word
    return out


def token_counts(docs: DataFrame, pieces: Mapping[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` of every row, from its whole text.

    A word takes the space before it along, as SentencePiece does; further white
    space counts character by character.  Null and empty texts have 0 of both.
    Texts are taken in slices of bounded size, whose distinct words are scored once.
    """
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, totals = [], []
            for _, texts in slices(batch.column(1)):
                split = [split_words(t.decode("utf-8")) for t in texts]
                counts = count_pieces({w for words in split for w in words}, pieces)
                sizes += map(len, split)
                totals += [sum(map(counts.__getitem__, words)) for words in split]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())],
                                             names=["doc_id", "n_words", "n_tokens"])

    return source.mapInArrow(run, f"doc_id {kind}, n_words long, n_tokens long")


def split_words(text: str | None) -> list[str]:
    """Pre-tokens of a text, with ``SPACE`` for spaces and one before the first word."""
    return [w.replace(" ", SPACE) for w in _WORD.findall(" " + text)] if text else []
