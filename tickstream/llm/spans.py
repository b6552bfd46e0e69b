"""Regular-expression spans in code points, as column expressions.

Every function takes time in proportion to the text, however many spans it has: positions are
added up, and texts are cut, in blocks of spans first and then within each block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_blocks(items: Column) -> Column:
    """An array cut into consecutive arrays of ``BLOCK`` items; the last may be shorter."""

    def cut(items: Column) -> Column:
        firsts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
        return F.transform(firsts, lambda first: F.slice(items, first, F.lit(BLOCK)))

    return let(items, cut)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each integer of an array, it and all before it combined, starting from 0."""

    def add(done: Column, x: Column) -> Column:
        last = combine(done["last"], x)
        return F.struct(last.alias("last"), F.concat(done["all"], F.array(last)).alias("all"))

    def add_block(done: Column, block: Column) -> Column:
        within = F.aggregate(block, F.struct(done["last"].alias("last"), F.array().cast("array<int>").alias("all")), add)
        return let(within, lambda w: F.struct(w["last"].alias("last"), F.concat(done["all"], F.array(w["all"])).alias("all")))

    first = F.struct(F.lit(0).alias("last"), F.array().cast("array<array<int>>").alias("all"))
    return F.flatten(F.aggregate(in_blocks(numbers), first, add_block, lambda done: done["all"]))


def find_spans(text: Column, pattern: str | Column) -> Column:
    """All leftmost, non-overlapping matches as an array of ``start, end, value``.

    ``end`` is exclusive. The pattern must not match the empty string. NULL text has no spans.
    """
    nothing, pattern = F.array().cast(SPANS), F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    # The text between matches gives the positions: matches and gaps alternate.
    steps = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.struct((F.length(gap) + F.length(m)).alias("step"), m.alias("value")))

    def place(steps: Column) -> Column:
        ends = running(F.transform(steps, lambda s: s["step"]), lambda total, step: total + step)
        return F.zip_with(steps, ends, lambda s, end: F.struct((end - F.length(s["value"])).alias("start"), end.alias("end"), s["value"].alias("value")))

    # The text after the last match is a gap without a match.
    spans = let(F.filter(steps, lambda s: s["value"].isNotNull()), place)
    return F.when(F.rlike(text, pattern), spans).otherwise(nothing)


def join_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, in the array's order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _rewrite(text: Column, spans: Column, mark: Callable[[Column, Column, Column], Column]) -> Column:
    """The text with ``mark(span, start, end)`` in place of what each span covers first.

    Spans must be sorted by start. ``start`` and ``end`` leave out what earlier spans cover.
    """

    def write_block(cuts: Column) -> Column:
        first = F.get(cuts, F.lit(0))["from"]
        part = F.substring(text, first + 1, F.element_at(cuts, -1)["to"] - first)
        return let(part, lambda p: F.array_join(F.transform(cuts, lambda c: F.concat(F.substring(p, c["from"] - first + 1, c["to"] - c["from"]), c["mark"])), ""))

    def write(spans: Column, reach: Column) -> Column:
        def cut(s: Column, i: Column) -> Column:
            before = F.when(i > 0, F.get(reach, i - 1)).otherwise(0)
            start, end = F.greatest(s["start"], before), F.greatest(s["end"], before)
            return F.struct(before.alias("from"), start.alias("to"), mark(s, start, end).alias("mark"))

        blocks = F.transform(in_blocks(F.transform(spans, cut)), write_block)
        return F.concat(F.array_join(blocks, ""), F.substring(text, F.element_at(reach, -1) + 1, F.length(text)))

    def rewrite(spans: Column) -> Column:
        reach = running(F.transform(spans, lambda s: s["end"]), F.greatest)
        return F.when(F.size(spans) > 0, let(reach, lambda r: write(spans, r))).otherwise(text)

    return let(spans, rewrite)


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span of ``kind, start, end`` replaced by its kind in brackets.

    Spans must be sorted by start; what overlaps an earlier span is covered by that one's mark.
    """
    return _rewrite(text, spans, lambda s, start, end: F.when(s["start"] == start, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))


def blank_spans(text: Column, spans: Column) -> Column:
    """The text with blanks in place of each span of ``start, end``; all positions stay.

    Spans must be sorted by start.
    """
    return _rewrite(text, spans, lambda s, start, end: F.repeat(F.lit(" "), end - start))


def apart_from(spans: Column, others: Column) -> Column:
    """The spans of ``start, end, value`` that overlap none of ``others``, sorted by start."""

    def event(is_other: bool) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), F.lit(not is_other).alias("own"), s["end"].alias("end"), s["value"].alias("value"))

    def free(events: Column) -> Column:
        # Sorted by start, an overlap shows in the furthest end so far or in the next start.
        reach = running(F.transform(events, lambda e: F.when(e["own"], 0).otherwise(e["end"])), F.greatest)
        far = 2**31 - 1
        ahead = F.reverse(running(F.transform(F.reverse(events), lambda e: F.when(e["own"], 0).otherwise(far - e["start"])), F.greatest))
        checked = F.zip_with(F.arrays_zip(events.alias("e"), reach.alias("reach")), ahead, lambda x, a: F.struct(x["e"].alias("e"), x["reach"].alias("reach"), (far - a).alias("next")))
        kept = F.filter(checked, lambda x: x["e"]["own"] & (x["reach"] <= x["e"]["start"]) & (x["next"] >= x["e"]["end"]))
        return F.transform(kept, lambda x: F.struct(x["e"]["start"].alias("start"), x["e"]["end"].alias("end"), x["e"]["value"].alias("value")))

    def merged(spans: Column) -> Column:
        events = F.array_sort(F.concat(F.transform(spans, event(False)), F.transform(others, event(True))))
        return F.when((F.size(spans) > 0) & (F.size(others) > 0), let(events, free)).otherwise(spans)

    return let(spans, merged)
