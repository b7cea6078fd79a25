"""Column expressions shared by the operators that run without Python workers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rows of equal text share all results that depend on the text alone. They are
# joined on this digest, so repeated or missing document ids do no harm.


def text_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer copies an expression into every place that uses it, inside a
    lambda even once per element. A lambda's own variable is never copied.
    """
    return F.transform(F.array(value), body)[0]


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Where a regular expression matches: an array of structs of ``start`` and
    ``end`` (code points, end exclusive), ``value`` (the given group), ``match``
    and ``before`` (the text since the last match). Null text has no matches."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    # What lies between the matches gives their positions.
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"), values.alias("value"))
    span = "array<struct<start:int,end:int,value:string,match:string,before:string>>"

    def place(pieces: Column) -> Column:
        lengths = running(pieces, lambda p: F.length(p["before"]) + F.length(p["match"]), lambda a, b: a + b)
        return let(lengths, lambda begins: F.transform(pieces, lambda p, i: F.struct(
            (begins[i] + F.length(p["before"])).alias("start"), (begins[i] + F.length(p["before"]) + F.length(p["match"])).alias("end"),
            p["value"].alias("value"), p["match"].alias("match"), p["before"].alias("before"))))

    return F.when(text.rlike(pattern), let(F.filter(pieces, lambda p: p["match"].isNotNull()), place)).otherwise(F.array().cast(span))


RUN = 256


def running(items: Column, number: Callable[[Column], Column], add: Callable[[Column, Column], Column]) -> Column:
    """For each item of an array that is not empty, the sum of the numbers of those before
    it, by ``add``; 0 for the first. A growing array is copied with every element, so sums
    are taken over short runs and then over the runs."""
    def grow(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), lambda done, x: F.array_append(done, add(F.element_at(done, -1), x)))

    last = F.size(items) - 1
    # A slice of the items would copy them all; single elements do not.
    runs = F.transform(F.sequence(F.lit(0), F.floor(last / RUN).cast("int")), lambda i: grow(F.transform(
        F.sequence(i * RUN, F.least(i * RUN + RUN - 1, last)), lambda j: number(items[j]))))
    return let(runs, lambda parts: let(grow(F.transform(parts, lambda p: F.element_at(p, -1))), lambda before: F.flatten(
        F.transform(parts, lambda part, i: F.transform(F.slice(part, F.lit(1), F.size(part) - 1), lambda x: add(before[i], x))))))


def in_runs(spans: Column) -> Column:
    """Spans by start, in runs of some dozens that know their extent."""
    def cut(ordered: Column) -> Column:
        last = F.size(ordered) - 1
        runs = F.transform(F.sequence(F.lit(0), F.floor(last / 64).cast("int")), lambda i: F.transform(
            F.sequence(i * 64, F.least(i * 64 + 63, last)), lambda j: F.get(ordered, j)))
        return F.transform(F.filter(runs, lambda r: last >= 0), lambda r: F.struct(
            r[0]["start"].alias("start"), F.array_max(F.transform(r, lambda s: s["end"])).alias("end"), r.alias("spans")))

    return let(F.sort_array(spans), cut)


def overlapping(runs: Column, span: Column) -> Column:
    """The spans that overlap the given one; most runs are passed over whole."""
    def meets(other: Column) -> Column:
        return (other["start"] < span["end"]) & (other["end"] > span["start"])

    return F.flatten(F.transform(F.filter(runs, meets), lambda r: F.filter(r["spans"], meets)))


def labelled(spans: Column, kind: str, rank: int, valid: Callable[[Column], Column] | None = None) -> Column:
    """The spans that pass ``valid``, as sortable structs with their kind."""
    kept = F.filter(spans, valid) if valid else spans
    return F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))


SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def spans_text(spans: Column) -> Column:
    """Spans as text: kind:start:end by start, then rank, joined by commas."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
