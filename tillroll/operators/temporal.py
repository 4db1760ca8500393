"""Temporal joins of facts to one anchor date per key, such as purchases to a member's join date.

Facts are shuffled by key. If the keys may be skewed, first aggregate the facts to one row per key and day,
so that the number of days bounds the size of every group.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName
from tillroll.operators.ranking import top_per_group

Side = Literal["before", "after"]


def relative_to(
    facts: DataFrame,
    anchors: DataFrame,
    key: str,
    time: str,
    anchor: str,
    side: Side,
    inclusive: bool = False,
) -> DataFrame:
    """Return the facts whose `time` is before or after their key's `anchor`, joined with the anchor's columns.

    `anchors` must have one row per key. Equal times match only if `inclusive`, and null times never match.
    """
    if side not in ("before", "after"):
        raise ValueError(f"side must be 'before' or 'after', not {side!r}")
    earlier, later = (
        (F.col(time), F.col(anchor))
        if side == "before"
        else (F.col(anchor), F.col(time))
    )
    return facts.join(anchors, key).where(
        earlier <= later if inclusive else earlier < later
    )


def nearest_to(
    facts: DataFrame,
    anchors: DataFrame,
    key: str,
    time: str,
    anchor: str,
    side: Side,
    ties: Sequence[ColumnOrName] = (),
    inclusive: bool = False,
) -> DataFrame:
    """As-of join: return each key's fact nearest to its anchor on the given `side`. Unmatched keys are omitted.

    `ties` lists the tie-breakers for facts with the same time. Without it, all tied facts are kept.
    """
    candidates_df = relative_to(facts, anchors, key, time, anchor, side, inclusive)
    nearest_first = F.desc(time) if side == "before" else F.asc(time)
    return top_per_group(
        candidates_df, [key], [nearest_first, *ties], keep_ties=not ties
    )
