"""Find text spans by regex in linear time, and summarize spans as columns."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A detection rule for one `kind` of span: the leftmost non-overlapping matches of `pattern` that pass validation.

    A match is discarded if its `group` is shorter than `min_length` or if `check` rejects its text; no alternative
    match is tried. The pattern must be valid in both RE2 and Python, and character classes and case folding are
    ASCII-only. Where the pattern doesn't match, text matching `skip` is consumed, so a long run isn't rescanned from
    each of its characters. Increment `revision` when the behaviour of `check` changes, to invalidate stored findings.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    check: Callable[[str], bool] | None = None
    skip: str = "(?!)"
    revision: int = 1

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield the row index, start and exclusive end, in code points, of each span in non-null texts."""
        regex = re.compile(f"(?:{self.pattern})|(?P<skipped>{self.skip})", re.ASCII)
        # Prefilter with RE2, which is much faster but only reports whether a text has a match.
        for row_index in np.flatnonzero(
            pc.match_substring_regex(texts, self.pattern)
        ).tolist():
            for match in regex.finditer(texts[row_index].as_py()):
                is_candidate = (
                    match["skipped"] is None
                    and len(match[self.group]) >= self.min_length
                )
                if is_candidate and (self.check is None or self.check(match[0])):
                    yield row_index, *match.span()


def count_spans_by_kind(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return one `n_<kind>` column per kind, counting the spans of that kind in the array."""

    def count_kind(kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")

    return [count_kind(kind).alias(f"n_{kind}") for kind in kinds]


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
