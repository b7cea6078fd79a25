"""Secret scans that link the parts of a credential.

Some strings are secrets by their form alone: assignments to a password-like
name, access keys with a known prefix, long runs of hexadecimal digits. Others
are weak: a random-looking string, an account name or an endpoint proves
nothing. A weak secret is reported only where its complements, an access
identifier and an endpoint, lie within the same scope: an interval of text
around it. All parts of a scope belong to one row, so the interval join runs
inside the row, without a shuffle, however many rows a source has.

Null texts count as empty. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm.columns import SPANS, count_kind, labelled, let, match_spans, running, spans_text

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"

# Parts that count only together. Each pattern begins at a word boundary, so no
# text is scanned again from every character of a long word.
IDENTIFIER = (r"(?<![A-Za-z0-9_])(?:AKIA[A-Z0-9]{16,}+|(?i:client_?id|access_?id|account|user(?:_?name)?|login)"
              r"""["']?\x20{0,4}[:=]\x20{0,4}["']?[A-Za-z0-9._@+-]{3,}+)""")
ENDPOINT = (r"(?<![A-Za-z0-9_])(?:(?:https?|jdbc:[a-z]{2,12}|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s\"'<>]{4,}+"
            r"""|(?i:host(?:name)?|endpoint|server|url)["']?\x20{0,4}[:=]\x20{0,4}["']?[A-Za-z0-9.:/_-]{4,}+)""")
WEAK_SECRET = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/_=-])"
SCOPE = 300


def _random_looking(value: Column) -> Column:
    """Whether a string mixes digits, capitals and small letters, and is no path."""
    return value.rlike("[0-9].*[0-9]") & value.rlike("[A-Z]") & value.rlike("[a-z]") & ~value.rlike("/.*/.*/")


def base_spans(text: Column) -> Column:
    """Strings that are secrets by their form."""
    return F.concat(
        labelled(match_spans(text, ASSIGNED, 1), "assign", 0, lambda s: F.length(s["value"]) >= 6),
        labelled(match_spans(text, ACCESS), "access", 1),
        labelled(match_spans(text, HEX), "hex", 2)).cast(SPANS)


def _near(span: Column, parts: Column) -> Column:
    """Whether one of the intervals lies in the scope of a span, beside it."""
    return F.exists(parts, lambda p: (p["start"] < span["end"] + SCOPE) & (p["end"] > span["start"] - SCOPE)
                    & ((p["start"] >= span["end"]) | (p["end"] <= span["start"])))


def linked_spans(text: Column, strong: Column) -> Column:
    """Weak secrets with an access identifier and an endpoint in their scope.
    Those inside a strong span are known already."""
    def link(weak: Column) -> Column:
        joined = let(match_spans(text, IDENTIFIER), lambda ids: let(
            match_spans(text, ENDPOINT), lambda ends: F.filter(weak, lambda w: _near(w, ids) & _near(w, ends))))
        return labelled(joined, "linked", 3)

    weak = F.filter(match_spans(text, WEAK_SECRET), lambda w: _random_looking(w["value"]) & ~F.exists(
        strong, lambda s: (s["start"] < w["end"]) & (s["end"] > w["start"])))
    return let(weak, lambda found: F.when(F.size(found) > 0, link(found)).otherwise(F.array().cast(SPANS))).cast(SPANS)


def find_secrets(text: Column) -> Column:
    """A struct of ``base`` and ``linked``: arrays of spans with their kinds."""
    text = F.coalesce(text, F.lit(""))
    return let(base_spans(text), lambda base: F.struct(base.alias("base"), linked_spans(text, base).alias("linked")))


def report(found: Column) -> list[Column]:
    """Counts, a digest of the strong spans, and all spans as text."""
    base = found["base"]
    return [count_kind(base, "assign").alias("n_assign"), count_kind(base, "access").alias("n_access"),
            count_kind(base, "hex").alias("n_hex"), F.sha2(spans_text(base), 256).alias("base_sha256"),
            spans_text(F.concat(base, found["linked"])).alias("spans"), F.size(found["linked"]).cast("long").alias("n_linked")]


def mask(text: Column, found: Column) -> Column:
    """The text with every span replaced by ``[secret]``."""
    def write(spans: Column) -> Column:
        # How far the spans before each one reach.
        return let(running(spans, lambda s: s["end"], F.greatest), lambda reached: F.concat(F.array_join(F.flatten(
            F.transform(spans, lambda s, i: F.when(s["start"] < reached[i], F.array().cast("array<string>")).otherwise(F.array(
                F.substring(text, reached[i] + 1, s["start"] - reached[i]), F.lit("[secret]"))))), ""),
            F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))))

    return let(F.sort_array(F.concat(found["base"], found["linked"])), lambda spans: F.when(F.size(spans) == 0, text).otherwise(write(spans)))


def mask_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with all secrets masked."""
    found = "found"
    while found in documents.columns:
        found += "_"
    scanned = documents.withColumn(found, find_secrets(F.col(text)))
    return scanned.withColumn(text, mask(F.col(text), F.col(found))).select(documents.columns)
