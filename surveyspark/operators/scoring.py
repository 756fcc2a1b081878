"""Scoring rows with a caller-supplied language model, on the executors.

The caller passes a *factory* that builds a scorer on the executor (one
client per Python worker, which serves all of the worker's tasks).  A scorer is called as
``scorer(system, user, attempt=k, context=c)`` and returns the reply text,
or None for no reply.  A reply without the score marker is asked again,
up to ``max_attempts`` times, and so is a call that raises an error, which
never fails the job; after errors the scorer rests before it asks again, each
time twice as long.  With some ``patience``, calls that raise during an outage
use up no attempts.  The last reply, the number of attempts and a status are
recorded: scored, exhausted, or failed if the last call raised.  The score is
cut out afterwards by a Spark expression, at the place where the marker was found.

Requests travel to Python workers in Arrow batches through
``mapInPandas``; nothing about them passes through the Spark driver.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from surveyspark.functions.casts import strip_text

# The marker looked for between attempts, in any case.  No letter outside ASCII has
# one of its letters as lower case, so this finds what the Spark expression that
# extracts the score finds.
_MARKER = "score:"
_MARKER_IN_ANY_CASE = re.compile(_MARKER, re.IGNORECASE | re.ASCII)

# Seconds that a scorer rests after a first failed attempt, and at most.
FIRST_PAUSE, LONGEST_PAUSE = 0.5, 60.0

# Requests of a task that are asked, and rest after errors, together.
ASKED_TOGETHER = 20_000

ScorerFactory = Callable[[], Callable[..., "str | None"]]

# The scorer of this Python worker, by the job that it serves.
_scorers: dict[str, Callable[..., "str | None"]] = {}


def _scorer(job: str, factory: ScorerFactory) -> Callable[..., "str | None"]:
    """The job's scorer in this worker, built by its first task here."""
    if job not in _scorers:
        _scorers.clear()
        _scorers[job] = factory()
    return _scorers[job]


def _together(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in batches of at least ``rows``, except for the last."""
    held: list[pd.DataFrame] = []
    for pdf in batches:
        held.append(pdf)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def _score_start(reply) -> int:
    """Position, from 1, of the text after the first marker; 0 without a marker."""
    if not isinstance(reply, str):
        return 0
    lowered = reply.lower()
    at = lowered.find(_MARKER)
    if at < 0:
        return 0
    if len(lowered) != len(reply):  # a capital I with a dot becomes two characters
        at = _MARKER_IN_ANY_CASE.search(reply).start()
    return at + len(_MARKER) + 1


def score_rows(requests: DataFrame, scorer_factory: ScorerFactory, keys: Sequence[str],
               max_attempts: int = 10, context: str | None = None,
               partitions: int | None = None, carry: Sequence[str] = (),
               pause: float = FIRST_PAUSE, patience: float = 0.0) -> DataFrame:
    """Ask the scorer once per request and again while the reply lacks a marker.

    ``requests`` holds the key columns, ``system`` and ``user`` (and the
    optional ``context`` column handed to the scorer).  ``partitions``
    sets how many scorers run at once (the session's parallelism if not
    given); requests are hash-partitioned on
    their keys, so the same request always lands in the same partition.
    With ``partitions=0`` they stay in the partitions that they have.
    ``pause`` is the rest in seconds after the first attempt that raised
    errors; it doubles with each further one, up to ``LONGEST_PAUSE``.
    ``patience`` is how many seconds of such rests each batch of requests has
    before calls that raise count as attempts.
    Output: keys, the ``carry`` columns, ``reply``, ``attempts``,
    ``status`` and ``score``.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    keys = list(keys)
    passed = keys + [c for c in carry if c not in keys]
    cols = [*passed, "system", "user"] + ([context] if context else [])
    src = requests.select(*cols)
    if partitions != 0:
        src = src.repartition(partitions or src.sparkSession.sparkContext.defaultParallelism, *keys)
    key_fields = [src.schema[c] for c in passed]
    out_schema = StructType([*key_fields, StructField("reply", StringType()),
                             StructField("attempts", IntegerType()),
                             StructField("status", StringType()),
                             StructField("__start", IntegerType())])

    job = uuid.uuid4().hex

    def run(batches):
        scorer = _scorer(job, scorer_factory)
        for pdf in _together(batches, ASKED_TOGETHER):
            n = len(pdf)
            replies: list = [None] * n
            attempts = [0] * n
            status = ["exhausted"] * n
            starts = [0] * n
            rest = pause
            systems, users = pdf["system"].tolist(), pdf["user"].tolist()
            ctx = pdf[context].tolist() if context else [None] * n
            patient = patience
            attempt = 1
            while attempt <= max_attempts and (pending := [i for i in range(n) if status[i] != "scored" and attempts[i] < attempt]):
                for i in pending:
                    try:
                        replies[i] = scorer(systems[i], users[i], attempt=attempt, context=ctx[i])
                    except Exception:  # whatever a client raises: an outage must not lose the other replies
                        status[i] = "failed"
                        continue
                    starts[i] = _score_start(replies[i])
                    status[i] = "scored" if starts[i] else "exhausted"
                    attempts[i] = attempt
                down = [i for i in pending if status[i] == "failed"]
                if down and (patient > 0 or attempt < max_attempts):
                    time.sleep(wait := min(rest, LONGEST_PAUSE))
                    rest *= 2
                    if patient > 0:
                        patient -= wait
                        continue
                for i in down:
                    attempts[i] = attempt
                attempt += 1
            out = pdf[passed].copy()
            out["reply"] = replies
            out["attempts"] = pd.array(attempts, dtype="int32")
            out["status"] = status
            out["__start"] = pd.array(starts, dtype="int32")
            yield out

    scored = src.mapInPandas(run, out_schema)
    after = F.substr("reply", F.col("__start"))
    return scored.withColumn("score", F.when(F.col("status") == "scored", strip_text(after))).drop("__start")
