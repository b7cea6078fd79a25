"""Personal data: fixed forms, and identifiers found by bootstrapping.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They are the seeds from which further identifiers are learned: the word before a
number and the number's form make a lexical pattern. Patterns and numbers form a
graph, whose edges are the occurrences in the corpus. A pattern is as credible
as the numbers it introduces, a number as credible as the patterns around it.
Numbers accepted in one round are seeds of further patterns in the next. A word
that mostly introduces one kind vouches for other forms with as many digits as
that kind may have. Numbers in the place of a credible pattern are reported with
the kind of its seeds.

Null texts count as empty. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm.columns import SPANS, count_kind, in_runs, labelled, let, match_spans, overlapping, spans_text, text_key
from retailcast.session import materialize

# A match may start at the start of a run of its characters or where the last
# match ended. This finds what a plain search finds, in time linear in the text.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

# Candidates: numbers of six digits or more, separators allowed between them.
NUMBER = r"(?<![A-Za-z0-9.+_-])[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9]){5,}+(?![A-Za-z0-9_])"
ROUNDS = 3
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.8
# How many digits a number may have, for kinds that are written in many forms.
DIGITS = {"phone": (9, 15), "card": (12, 19)}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The checksum of card numbers: from the right, every second digit doubled."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_card(span: Column) -> Column:
    digits = _digits(span["match"])
    return F.when(F.length(digits).between(*DIGITS["card"]), passes_luhn(digits)).otherwise(F.lit(False))


def _is_ip(span: Column) -> Column:
    # Leading zeros may make a part longer than three digits.
    return F.forall(F.split(span["match"], r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3)
                    & (F.substring(F.concat(F.lit("000"), p), -3, 3).cast("int") <= 255))


def base_spans(text: Column) -> Column:
    """Personal data by form alone."""
    none = F.array().cast(SPANS)
    email = F.when(F.contains(text, F.lit("@")), labelled(match_spans(text, EMAIL), "email", 0)).otherwise(none)
    phone = F.when(F.contains(text, F.lit("+")), labelled(
        match_spans(text, PHONE), "phone", 3, lambda s: F.length(_digits(s["match"])).between(*DIGITS["phone"]))).otherwise(none)
    numbers = F.when(text.rlike("[0-9]"), F.concat(
        labelled(match_spans(text, IP), "ip", 1, _is_ip), labelled(match_spans(text, CARD), "card", 2, _is_card))).otherwise(none)
    return F.concat(email, numbers, phone).cast(SPANS)


MENTIONS = "array<struct<start:int,end:int,value:string,form:string,cue:string,kind:string>>"


def mentions(text: Column, base: Column) -> Column:
    """All candidate numbers with their pattern: the word before and the number's
    form (its digits as 9, without a leading plus sign). ``kind`` is that of a base span over the same digits."""
    def describe(s: Column, runs: Column) -> Column:
        seed = F.array_min(F.transform(overlapping(runs, s), lambda b: F.struct(b["rank"].alias("rank"), b["kind"].alias("kind"))))
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), _digits(s["match"]).alias("value"),
            F.regexp_replace(F.regexp_replace(s["match"], "^[+(]+", ""), "[0-9]", "9").alias("form"),
            F.lower(F.regexp_extract(F.substring(s["before"], -60, 60), r"([^\s:=#]{1,40})[\s:=#]{0,9}$", 1)).alias("cue"),
            seed["kind"].alias("kind"))

    return F.when(text.rlike("[0-9]"), let(in_runs(base), lambda runs: F.transform(
        match_spans(text, NUMBER), lambda s: describe(s, runs)))).otherwise(
        F.array().cast(MENTIONS)).cast(MENTIONS)


def _score(credited: DataFrame) -> DataFrame:
    """Credible patterns (cue, form, kind, confidence), one kind each, from edges
    with the ``kind`` of their number and the ``credit`` of that."""
    sums = materialize(credited.groupBy("cue", "form", "kind").agg(
        F.count("*").alias("n"), F.sum("credit").alias("credit"),
        F.count_if(F.col("credit") >= MIN_CONFIDENCE).alias("seeds")), "pattern-sums")
    # A pattern stands for the kind that most of its seeds have.
    found = sums.groupBy("cue", "form").agg(F.sum("n").alias("n"), F.max(F.struct("seeds", "kind", "credit")).alias("top")).select(
        "cue", "form", "top.kind", "top.seeds", (F.col("top.credit") / F.col("n")).alias("confidence"))
    for kind, (least, most) in DIGITS.items():
        plausible = sums.where(F.length(_digits(F.col("form"))).between(least, most))
        same = F.col("kind") == kind
        cues = plausible.groupBy("cue").agg(
            F.sum(F.when(same, F.col("seeds")).otherwise(0)).alias("seeds"),
            (F.sum(F.when(same, F.col("credit")).otherwise(0.0)) / F.sum("n")).alias("confidence"))
        found = found.union(plausible.select("cue", "form").distinct().join(cues, "cue").select(
            "cue", "form", F.lit(kind).alias("kind"), "seeds", "confidence"))
    return materialize(found.where((F.col("seeds") >= MIN_SEEDS) & (F.col("confidence") >= MIN_CONFIDENCE))
                       .groupBy("cue", "form").agg(F.max(F.struct("confidence", "kind")).alias("top"))
                       .select("cue", "form", "top.kind", "top.confidence"), "pattern-scores")


def credible_patterns(found: DataFrame) -> DataFrame:
    """Patterns (cue, form, kind) whose numbers are mostly of one kind.

    ``found`` has a row per mention. Edges are distinct pairs of pattern and
    number, so copies of a document add no weight and hot words are summed
    before they move.
    """
    edges = materialize(found.where(F.length("cue") > 0).groupBy("cue", "form", "value").agg(F.max("kind").alias("seed")),
                        "pattern-edges")
    # Seeds are certain.
    patterns = _score(edges.withColumn("kind", F.col("seed")).withColumn("credit", F.col("seed").isNotNull().cast("double")))
    for _ in range(ROUNDS - 1):
        # Another number is believed as far as the words before it elsewhere are:
        # what a word says of its own numbers is no evidence for its patterns.
        said = materialize(edges.where("seed is null").join(patterns, ["cue", "form"]).groupBy("value", "kind", "cue").agg(
            F.log(F.greatest(1 - F.max("confidence"), F.lit(1e-9))).alias("doubt")), "pattern-numbers")
        numbers = said.groupBy("value", "kind").agg(F.sum("doubt").alias("doubts")).groupBy("value").agg(
            F.min(F.struct("doubts", "kind")).alias("top")).select("value", "top.kind", "top.doubts")
        believed = edges.join(numbers, "value", "left").join(said, ["value", "kind", "cue"], "left")
        credit = F.coalesce(1 - F.exp(F.col("doubts") - F.coalesce("doubt", F.lit(0.0))), F.lit(0.0))
        patterns = _score(believed.select(
            "cue", "form", F.coalesce("seed", "kind").alias("kind"),
            F.when(F.col("seed").isNotNull(), 1.0).otherwise(credit).alias("credit")))
    return patterns


def find_personal_data(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """A row per document: the columns in ``keep``, ``base`` (spans by form) and
    ``learned`` (spans by credible patterns, beside the base ones)."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = let(base_spans(body), lambda base: F.struct(base.alias("base"), mentions(body, base).alias("mentions")))
    scanned = materialize(documents.select(*keep, text_key(F.col(text)).alias("text_key"), found.alias("f"))
                          .select(*keep, "text_key", "f.base", "f.mentions"), "personal-data")
    rows = scanned.where(F.size("mentions") > 0).select("text_key", F.explode("mentions").alias("m")).select("text_key", "m.*")
    patterns = credible_patterns(rows)
    learned = (rows.where("kind is null").join(patterns, ["cue", "form"]).drop(rows["kind"])
               .groupBy("text_key").agg(F.collect_set(F.struct(
                   "start", F.lit(len(KINDS)).alias("rank"), F.concat(F.lit("learned_"), patterns["kind"]).alias("kind"), "end"))
                   .alias("learned")))
    return scanned.join(learned, "text_key", "left").select(
        *keep, "base", F.coalesce("learned", F.array().cast(SPANS)).alias("learned"))


def report(base: Column, learned: Column) -> list[Column]:
    """Counts by kind, a digest of the spans by form, and all spans as text."""
    return [*[count_kind(base, kind).alias(f"n_{kind}") for kind in KINDS],
            F.sha2(spans_text(base), 256).alias("base_sha256"),
            spans_text(F.concat(base, learned)).alias("spans"), F.size(learned).cast("long").alias("n_learned")]
