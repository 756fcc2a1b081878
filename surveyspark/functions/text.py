"""Text expressions: score extraction, prompts and readable labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyspark.functions.casts import _col, strip_text

# The marker a scorer writes before its rating, matched in any letter case.
SCORE_MARKER = "score:"

# Fixed instruction sent with every task prompt.
TASK_SYSTEM_PROMPT = (
    "You assess how exposed work is to automation by artificial intelligence. "
    "Rate the likelihood on a scale from 1 (very unlikely) to 7 (very likely). "
    "Reply with the marker Score: followed by a single whole number and give no explanation."
)

# Fixed instruction sent with every occupation familiarity prompt.
FAMILIARITY_SYSTEM_PROMPT = (
    "You assess how familiar with artificial intelligence people in an occupation "
    "are likely to be. Rate it on a scale from 1 (not familiar at all) to 7 "
    "(extremely familiar). Reply with the marker Score: followed by a single whole "
    "number and give no explanation."
)


def has_marker(reply: str | Column) -> Column:
    """True when the reply contains the score marker in any case; NULL reply is False."""
    return F.coalesce(_col(reply).rlike(r"(?i)score:"), F.lit(False))


def extract_score(reply: str | Column) -> Column:
    """All text after the first case-insensitive ``score:``, stripped at both ends.

    NULL when the reply has no marker (or is NULL).  The text is not checked
    for being a number: ``Score: 3 score: 4`` gives ``3 score: 4``.
    """
    r = _col(reply)
    tail = F.regexp_extract(r, r"(?is)score:(.*)", 1)
    return F.when(has_marker(r), strip_text(tail))


def task_prompt(task: str | Column, horizon: str | Column) -> tuple[Column, Column]:
    """The (system, user) chat messages asking about one task and horizon."""
    user = F.concat(
        F.lit("Task: "), _col(task),
        F.lit("\nTime horizon: "), _col(horizon),
        F.lit("\nHow likely is it that AI replaces this task within the time horizon?"),
    )
    return F.lit(TASK_SYSTEM_PROMPT), user


def familiarity_prompt(title: str | Column, description: str | Column) -> tuple[Column, Column]:
    """The (system, user) chat messages asking about one occupation.

    A missing description is sent as an empty line; the occupation is still asked.
    """
    user = F.concat(
        F.lit("Occupation: "), _col(title),
        F.lit("\nDescription: "), F.coalesce(_col(description), F.lit("")),
        F.lit("\nHow familiar with AI is someone in this occupation likely to be?"),
    )
    return F.lit(FAMILIARITY_SYSTEM_PROMPT), user


def format_test(prefix: str | Column, f: str | Column, df_num: str | Column,
                df_denom: str | Column, p: str | Column) -> Column:
    """Legend text of an F test, e.g. ``Adjusted: F(3, 120) = 4.20, p = 0.007``."""
    p = _col(p)
    tail = F.when(p < 0.001, F.lit("p < 0.001")).otherwise(F.format_string("p = %.3f", p))
    return F.concat(
        _col(prefix) if not isinstance(prefix, str) else F.lit(prefix),
        F.lit(": F("), _col(df_num).cast("long").cast("string"), F.lit(", "),
        _col(df_denom).cast("long").cast("string"), F.lit(") = "),
        F.format_string("%.2f", _col(f)), F.lit(", "), tail,
    )


def format_percent(share: str | Column) -> Column:
    """A share as a percentage label with one decimal, e.g. ``41.8%``."""
    return F.format_string("%.1f%%", _col(share) * 100.0)
