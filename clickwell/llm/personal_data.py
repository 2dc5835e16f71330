"""Finding personal data by labelers that vote, without labelled examples.

E-mail addresses, IP addresses, card numbers and phone numbers in their strict
formats always count. Looser candidates (phone numbers without a country code,
disguised e-mail addresses, names after a title, a known given name or a word
that announces one) are judged by a classifier. Its training labels come from labelers that vote for
or against a span or abstain: one knows the formats, one looks entries up in
lists, one reads the words before the span. Expectation-maximisation over the
counts of vote patterns estimates how reliable each labeler is and so how
likely each pattern means personal data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.llm.columns import BLOCK, let, running
from clickwell.llm.tables import read_table
from clickwell.session import work_dir

KINDS = ("email", "ip", "card", "phone", "name")

# Each kind has a pattern and characters of which any match holds at least one, so
# that most texts need no search. A match starts at the start of a run of its characters or where the last match
# ended, which is where the leftmost match starts anyway; possessive repeats then
# keep the search linear in the length of the text.
STRICT = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"(?=[0-9])(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}

# Common given names and titles in English, French, German and Spanish.
GIVEN_NAMES = (
    "Anna", "Antonio", "Camille", "Carlos", "Carmen", "David", "Elena", "Emily", "Emma", "Hans",
    "James", "Jean", "John", "José", "Julia", "Karl", "Laura", "Louis", "Lucía", "Maria", "María",
    "Marie", "Mary", "Michael", "Miguel", "Paul", "Peter", "Pierre", "Robert", "Sarah", "Sophie",
    "Thomas", "William",
)
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora")

# National phone numbers look like many other numbers, and names like other capitalised
# words, so without a country code, title or known given name they need a word that announces them.
PHONE_CUE = r"(?<=\b(?:[Tt]el|[Tt]él|[Pp]hone|[Cc]all|[Tt]elefon|[Tt]éléphone|[Tt]eléfono|[Mm]obile?|[Mm]óvil|[Ff]ax)[.:/]?:?\x20)"
NAME_CUE = r"(?<=\b(?:[Nn]ame|[Nn]om|[Nn]ombre|[Cc]ontact|[Cc]ontacto|[Kk]ontakt):\x20)"
LOOSE = {
    "email": ("([", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++"),
    "phone": (
        "",
        r"(?=[(0-9])(?<![0-9])(?:\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
        rf"|{PHONE_CUE}\(?[0-9]{{2,5}}\)?(?:[\x20./-]?[0-9]{{2,}}+){{1,5}}+)",
    ),
    "name": (
        "",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(GIVEN_NAMES)}) \p{{Lu}}\p{{Ll}}++"
        rf"|{NAME_CUE}\p{{Lu}}\p{{Ll}}++(?:[\x20-]\p{{Lu}}\p{{Ll}}++){{1,3}})",
    ),
}
LISTED = (
    r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$"
    rf"|^(?:{'|'.join(TITLES + GIVEN_NAMES)})\b"
    r"|^(?:4|5[1-5]|3[47]|6011)[0-9\x20-]{11,}$|^\+(?:1|33|34|44|49)[^0-9]"
)
CUES_FOR = r"(?i)(?:e-?mail|contact|phone|tel|call|mobile|fax|card|visa|address|name|dear|sincerely|kontakt|correo|courriel|appel)"
CUES_AGAINST = r"(?i)(?:version|isbn|order|invoice|ref|serial|model|street|saint|award|example)"
CONTEXT_CHARS = 30
LABELERS = ("format", "listed", "context")
# Labelers are taken to be right in this many of one more cases until the spans say otherwise.
BELIEF = 9.0
ROUNDS = 20


@dataclass(frozen=True)
class SpanModel:
    """A trained span classifier: how each trait changes the log-odds, from even odds on."""

    weights: dict[str, float]
    reliability: dict[str, tuple[float, float]]


def matches(text: Column, needed: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of ``(start, end, value, before)``, in code points.

    ``before`` is the text just before the match. Any match holds one of the
    characters ``needed``, if there are any.
    """

    def locate(last: Column, piece: Column) -> Column:
        start = last["end"] + F.length(piece["between"])
        before = F.concat(last["tail"], piece["between"])
        return F.struct(
            start.alias("start"),
            (start + F.length(piece["value"])).alias("end"),
            piece["value"].alias("value"),
            F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
            F.right(F.concat(before, piece["value"]), F.lit(CONTEXT_CHARS)).alias("tail"),
        )

    origin = F.struct(
        F.lit(0).alias("start"), F.lit(0).alias("end"), *(F.lit("").alias(c) for c in ("value", "before", "tail"))
    )

    def located(found: Column) -> Column:
        pieces = F.zip_with(
            F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
            found,
            lambda between, value: F.struct(between.alias("between"), value.alias("value")),
        )
        return F.when(F.size(found) > 0, let(pieces, lambda p: running(p, origin, locate))).otherwise(
            F.slice(F.array(origin), 1, 0)
        )

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if needed:
        possible = reduce(or_, (F.contains(text, F.lit(c)) for c in needed))
        found = F.when(possible, found).otherwise(F.array().cast("array<string>"))
    return let(found, located)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit of a card number."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    count = F.length(_digits(value))
    if kind == "card":
        return F.when(count.between(13, 19), passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return count.between(9, 15)
    return F.lit(True)


def strict_spans(text: Column) -> Column:
    """Spans in strict formats, an array of ``(kind, start, end, value)`` by kind, then start."""

    def of(kind: str) -> Column:
        valid = F.filter(matches(text, *STRICT[kind]), lambda m: _is_valid(kind, m["value"]))
        return F.transform(valid, lambda m: _span(kind, m))

    return F.concat(*map(of, STRICT))


def _span(kind: str, match: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), *(match[c].alias(c) for c in ("start", "end", "value", "before")))


def loose_spans(text: Column, strict: Column) -> Column:
    """Candidates in looser formats that overlap no strict span."""

    def of(kind: str) -> Column:
        return F.transform(matches(text, *LOOSE[kind]), lambda m: _span(kind, m))

    return let(
        F.concat(*map(of, LOOSE)),
        lambda loose: F.when((F.size(loose) > 0) & (F.size(strict) > 0), _apart(loose, strict)).otherwise(loose),
    )


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, found in one pass from each side."""

    def marked(array: Column, is_other: bool) -> Column:
        return F.transform(
            array, lambda s: F.struct(s["start"].alias("start"), F.lit(not is_other).alias("own"), s.alias("span"))
        )

    ordered = F.array_sort(F.concat(marked(spans, False), marked(others, True)))

    def state(item: Column, edge: Column, free: Column) -> Column:
        return F.struct(item["own"].alias("own"), item["span"].alias("span"), edge.alias("edge"), free.alias("free"))

    def from_left(last: Column, item: Column) -> Column:
        reach = F.when(item["own"], last["edge"]).otherwise(F.greatest(last["edge"], item["span"]["end"]))
        return state(item, reach, item["span"]["start"] >= last["edge"])

    def from_right(last: Column, item: Column) -> Column:
        nearest = F.when(item["own"], last["edge"]).otherwise(item["span"]["start"])
        return state(item, nearest, item["free"] & (item["span"]["end"] <= last["edge"]))

    def first(items: Column, edge: int) -> Column:
        return state(items[0], F.lit(edge), F.lit(True))

    left = let(ordered, lambda items: running(items, first(items, 0), from_left))
    both = let(F.reverse(left), lambda items: running(items, first(items, 2**31 - 1), from_right))
    return F.transform(F.filter(F.reverse(both), lambda s: s["own"] & s["free"]), lambda s: s["span"])


def _with_votes(spans: Column, is_strict: bool) -> Column:
    """Add each labeler's vote (1 for, 0 against, null if it abstains) and the traits the classifier sees."""

    def judge(span: Column) -> Column:
        before = span["before"]
        context = F.when(before.rlike(CUES_AGAINST), 0).when(before.rlike(CUES_FOR), 1)
        listed = F.when(span["value"].rlike(LISTED), 1).when(span["kind"] == "email", 0)
        count = F.length(_digits(span["value"]))
        varied = F.size(F.array_distinct(F.split(_digits(span["value"]), ""))) > 3
        form = F.lit(1) if is_strict else F.when((count > 0) & ~varied, 0)
        traits = F.array(
            F.concat(F.lit("kind "), span["kind"]),
            F.concat(F.lit("listed "), F.coalesce(listed.cast("string"), F.lit("-"))),
            F.concat(F.lit("context "), F.coalesce(context.cast("string"), F.lit("-"))),
            F.concat(F.lit("varied digits "), F.when(count > 0, varied.cast("string")).otherwise("-")),
        )
        return F.struct(
            *(span[c].alias(c) for c in ("kind", "start", "end", "value")),
            form.cast("int").alias("format"),
            listed.cast("int").alias("listed"),
            context.cast("int").alias("context"),
            traits.alias("traits"),
        )

    return F.transform(spans, judge)


def train(docs: DataFrame) -> SpanModel:
    """Estimate the labelers' reliabilities over all candidate spans of ``docs`` and fit the classifier.

    Only counts of vote patterns and traits are kept, and there are a few
    hundred of them at most, whatever the number of spans.
    """
    work_dir(docs.sparkSession)
    text = F.col("text")
    counts = (
        docs.select("text", strict_spans(text).alias("strict"))
        .select("text", "strict", loose_spans(text, F.col("strict")).alias("loose"))
        .select(
            F.explode(
                F.concat(
                    _with_votes(F.col("strict"), is_strict=True),
                    _with_votes(F.col("loose"), is_strict=False),
                )
            ).alias("span")
        )
        .groupBy(*(F.col(f"span.{c}").alias(c) for c in (*LABELERS, "traits")))
        .count()
        .checkpoint()
    )
    votes_for = sum((F.coalesce(F.col(n), F.lit(0)) for n in LABELERS), F.lit(0))
    votes = sum((F.col(n).isNotNull().cast("int") for n in LABELERS), F.lit(0))
    personal = (votes_for + 1) / (votes + 2)
    reliability: dict[str, tuple[float, float]] = {}
    for _ in range(ROUNDS):
        weighted = counts.withColumn("yes", F.col("count") * personal).withColumn("no", F.col("count") - F.col("yes"))
        totals = weighted.agg(
            F.sum("yes").alias("yes"),
            F.sum("no").alias("no"),
            *(
                F.sum(F.when(F.col(n) == vote, F.col(side))).alias(f"{n}_{vote}_{side}")
                for n in LABELERS
                for vote in (0, 1)
                for side in ("yes", "no")
            ),
        ).first().asDict()
        expected = lambda key: BELIEF if key.endswith(("_1_yes", "_0_no")) else 1.0
        got = lambda key: (totals[key] or 0.0) + expected(key)
        before = reliability
        reliability = {
            n: tuple(got(f"{n}_1_{s}") / (got(f"{n}_1_{s}") + got(f"{n}_0_{s}")) for s in ("yes", "no"))
            for n in LABELERS
        }
        log_odds = F.lit(math.log(got("yes") / got("no")))
        for n, (if_yes, if_no) in reliability.items():
            log_odds += (
                F.when(F.col(n) == 1, math.log(if_yes / if_no))
                .when(F.col(n) == 0, math.log((1 - if_yes) / (1 - if_no)))
                .otherwise(0.0)
            )
        personal = 1 / (1 + F.exp(-log_odds))
        if before and all(abs(a - b) < 1e-4 for n in LABELERS for a, b in zip(before[n], reliability[n])):
            break
    weighted = counts.withColumn("yes", F.col("count") * personal).withColumn("no", F.col("count") - F.col("yes"))
    traits = weighted.select(F.explode("traits").alias("trait"), "yes", "no").groupBy("trait").agg(
        F.sum("yes").alias("yes"), F.sum("no").alias("no")
    )
    # Each trait is first taken to be as common among personal spans as among others.
    share = got("yes") / (got("yes") + got("no"))
    odds = share / (1 - share)
    weights = {
        r["trait"]: math.log((r["yes"] + share) / (r["no"] + 1 - share) / odds) for r in traits.collect()
    }
    return SpanModel(weights, reliability)


def find(docs: DataFrame, model: SpanModel, spans_col: str = "spans") -> DataFrame:
    """Add the spans of personal data in ``text`` to ``docs``.

    ``spans`` is an array of ``(kind, start, end, value, strict)`` by kind, then
    start; positions are code points and ``end`` is exclusive. A null or empty
    text has none. Spans in strict formats may overlap those of another kind.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def likely(span: Column) -> Column:
        score = F.lit(0.0)
        for trait, weight in model.weights.items():
            score += F.when(F.array_contains(span["traits"], trait), weight).otherwise(0.0)
        return score > 0

    def result(span: Column, strict: bool) -> Column:
        return F.struct(*(span[c].alias(c) for c in ("kind", "start", "end", "value")), F.lit(strict).alias("strict"))

    def all_spans(strict: Column) -> Column:
        added = let(
            loose_spans(text, strict),
            lambda loose: F.when(
                F.size(loose) > 0, F.filter(_with_votes(loose, is_strict=False), likely)
            ),
        )
        found = F.concat(
            F.transform(strict, lambda s: result(s, True)),
            F.coalesce(
                F.transform(added, lambda s: result(s, False)),
                F.array().cast("array<struct<kind:string,start:int,end:int,value:string,strict:boolean>>"),
            ),
        )
        return let(found, lambda f: F.concat(*(F.array_sort(_of_kind(f, kind)) for kind in KINDS)))

    return docs.withColumn(spans_col, let(strict_spans(text), all_spans))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def cut(last: Column, span: Column) -> Column:
        apart = span["start"] >= last["end"]
        return F.struct(
            last["end"].alias("from"),
            F.greatest(span["start"], last["end"]).alias("to"),
            F.greatest(span["end"], last["end"]).alias("end"),
            F.when(apart, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))).otherwise("").alias("mark"),
        )

    origin = F.struct(*(F.lit(0).alias(c) for c in ("from", "to", "end")), F.lit("").alias("mark"))
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )

    def joined(cuts: Column) -> Column:
        # Finding a position takes time in proportion to it, so each block of cuts gets its own part of the text.
        def block_text(block: Column) -> Column:
            base = block[0]["from"]
            part = F.substring(text, base + 1, F.element_at(block, -1)["to"] - base)
            return let(part, lambda p: F.array_join(F.transform(
                block, lambda c: F.concat(F.substring(p, c["from"] - base + 1, c["to"] - c["from"]), c["mark"])
            ), ""))

        blocks = F.transform(
            F.sequence(F.lit(1), F.size(cuts), F.lit(BLOCK)), lambda at: let(F.slice(cuts, at, F.lit(BLOCK)), block_text)
        )
        return F.concat(
            F.array_join(blocks, ""), F.substring(text, F.element_at(cuts, -1)["end"] + 1, F.length(text))
        )

    whole = let(let(ordered, lambda o: running(o, origin, cut)), joined)
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the ``documents``: counts and digest of the strict spans, and all spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find(docs, train(docs)).select(
        "doc_id", "spans", F.filter("spans", lambda s: s["strict"]).alias("strict")
    )
    return found.select(
        "doc_id",
        *(
            F.size(_of_kind(F.col("strict"), kind)).cast("long").alias(f"n_{kind}") for kind in STRICT
        ),
        F.sha2(F.encode(_listed(F.col("strict")), "UTF-8"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
