"""Places of regular-expression matches in a text, as SQL expressions.

A span is a struct (``start``, ``end``, ``kind``, ``match``): code points from 0, end exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: int, end: int, kind: string, match: string>"
_POWERS = [2**i for i in range(31)]
_PAGE = 1024


def no_spans() -> Column:
    return F.from_json(F.lit("[]"), f"array<{SPAN}>")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, join: Callable[[Column, Column], Column] = operator.add) -> Column:
    """Running totals of an array, or what else ``join`` makes of all values so far.

    Each step joins in what lies twice as far back, so n values take n * log2(n) operations.
    """
    steps = F.filter(F.array(*map(F.lit, _POWERS)), lambda reach: reach < F.size(values))
    further = lambda sums, reach: F.transform(
        sums, lambda x, i: F.when(i >= reach, join(F.get(sums, i - reach), x)).otherwise(x)
    )
    return F.aggregate(steps, values, further)


def find_spans(text: Column, pattern: str, kind: str, only_if: Column) -> Column:
    """The leftmost non-overlapping matches of ``pattern``, none where ``only_if`` (a cheap test) fails.

    What lies between the matches gives their places.  The pattern must not match an empty string.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def placed(pairs: Column) -> Column:
        length = lambda pair: F.coalesce(F.length(pair["match"]), F.lit(0))
        ends = running(F.transform(pairs, lambda pair: F.coalesce(pair["gap"], F.lit(0)) + length(pair)))
        spans = F.zip_with(
            pairs,
            ends,
            lambda pair, end: F.struct(
                (end - length(pair)).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["match"].alias("match")
            ).cast(SPAN),
        )
        return F.filter(spans, lambda s: s["match"].isNotNull())

    return F.when(only_if, bound(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), placed)).otherwise(no_spans())


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, those with equal starts by their kind's place in ``kinds``."""
    place = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), place(s).alias("b"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda x: x["span"])


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, which are in order of their starts."""

    def free(known: Column) -> Column:
        steps = F.filter(F.reverse(F.array(*map(F.lit, _POWERS))), lambda step: step <= F.size(known))

        def alone(s: Column) -> Column:
            starts_before = lambda n: F.get(known, n - 1)["start"] < s["end"]
            earlier = F.aggregate(steps, F.lit(0), lambda n, step: F.when(starts_before(n + step), n + step).otherwise(n))
            return F.coalesce(F.get(known, earlier - 1)["reach"] <= s["start"], F.lit(True))

        return F.filter(spans, alone)

    ends = running(F.transform(others, lambda o: o["end"]), F.greatest)
    return bound(F.zip_with(others, ends, lambda o, end: F.struct(o["start"].alias("start"), end.alias("reach"))), free)


def pages(text: Column) -> Column:
    """The text in pieces of equal length, from which ``part`` reads without counting from the text's beginning."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE}}}"), F.lit(0))


def part(paged: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` up to ``end`` of a text in ``pages``."""
    first = F.floor(start / _PAGE).cast("int")
    some = F.slice(paged, first + 1, F.floor(F.greatest(end - 1, start) / _PAGE).cast("int") - first + 1)
    return F.substring(F.array_join(some, ""), start - first * _PAGE + 1, F.greatest(end - start, F.lit(0)))


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets.  Spans are in order; overlapping ones merge."""

    def masked(bind: Column) -> Column:
        reach, paged = bind["reach"], bind["paged"]
        until = lambda i: F.coalesce(F.get(reach, i - 1), F.lit(0))
        pieces = F.transform(
            spans,
            lambda s, i: F.when(
                s["start"] >= until(i),
                F.concat(part(paged, until(i), s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]")),
            ).otherwise(""),
        )
        return F.concat(F.array_join(pieces, ""), part(paged, F.element_at(reach, -1), F.length(text)))

    reach = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) > 0, bound(F.struct(reach.alias("reach"), pages(text).alias("paged")), masked)).otherwise(text)
