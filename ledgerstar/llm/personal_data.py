"""Find personal data in texts: mail and IP addresses, card and phone numbers.

Strict patterns with checks find the plain cases. Looser patterns also bring up odd spellings, most of which mean nothing.
Several labelers vote on every span: its pattern, a list of known beginnings or endings, cue words before it, and its
layout. No labeler is right all the time, and nobody has labelled the spans. Expectation-maximisation estimates from their
agreement how far to trust each one. A classifier learned from the estimates then decides about the loose spans.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.scratch import stored

BYTE_NUMBER = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


class Kind(NamedTuple):
    """``strict`` matches count if they pass the kind's check; ``loose`` ones are left to the labelers.

    The patterns start where a run of their characters starts, or right after the last match, so a long run is read once.
    """

    name: str
    hint: str
    strict: str
    loose: str
    known: str
    cues: str
    layout: str


KINDS = (
    Kind("email", "@|(?i:\\bat\\b)", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]++(?: ?(?:\(dot\)|\[dot\]| dot ) ?[A-Za-z0-9-]++)++",
         r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel|kontakt)\b", r"^[A-Za-z0-9]"),
    Kind("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"(?<![0-9])[0-9]{1,3}(?:(?: \. |\[\.\])[0-9]{1,3}){3}(?![0-9])",
         r"^(?!0|127|255)", r"(?i)\b(?:ip|address|host|server|login|adresse)\b", rf"^{BYTE_NUMBER}[^0-9]"),
    Kind("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", r"(?<![0-9.])[0-9]{4}(?:[._/][0-9]{4}){3}(?![0-9.])",
         r"^(?:3[47]|4|5[1-5]|6)", r"(?i)\b(?:card|visa|mastercard|amex|karte|carte|tarjeta)\b", r"^[0-9]{4}([^0-9]?)[0-9]{4}\1"),
    Kind("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", r"(?<![0-9+.(-])(?<!\+[0-9]{1,3} )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
         r"^[+(]", r"(?i)\b(?:tel|phone|call|mobile|fax|telefon|t[eé]l[eé]phone|tel[eé]fono)\b", r"[ ().-]"),
)
VOTES = ("strict", "known", "cued", "laid_out")
SPAN = "array<struct<start:int,kind:int,end:int,text:string,before:string>>"
CHUNK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def chunks(items: Column) -> Column:
    """An array in pieces of ``CHUNK`` items; the last may be empty."""
    return bound(items, lambda whole: F.transform(F.sequence(F.lit(0), F.floor(F.size(whole) / CHUNK).cast("int")),
                                                  lambda i: F.slice(whole, i * CHUNK + 1, CHUNK)))


def running(items: Column, start: int, step: Callable[[Column, Column], Column]) -> Column:
    """A running number before each item of an array; ``step`` gives the number after it.

    Appending to an array copies it, so the result is built in chunks, and holds nothing but numbers.
    """
    def walk(state: Column, chunk: Column) -> Column:
        def add(inner: Column, item: Column) -> Column:
            return F.struct(step(inner["at"], item).alias("at"), F.array_append(inner["done"], inner["at"]).alias("done"))

        begin = F.struct(state["at"].alias("at"), F.array().cast("array<int>").alias("done"))
        return F.aggregate(chunk, begin, add, lambda end: F.struct(end["at"].alias("at"), F.array_append(state["parts"], end["done"]).alias("parts")))

    begin = F.struct(F.lit(start).alias("at"), F.array().cast("array<array<int>>").alias("parts"))
    return F.aggregate(chunks(items), begin, walk, lambda end: F.flatten(end["parts"]))


def matches(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost matches that don't overlap, with their places in characters and up to 32 characters before each."""
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(gaps) - 1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def span(pair: Column, at: Column) -> Column:
        begin = at + F.length(pair["gap"])
        return F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (begin + F.length(pair["match"])).alias("end"),
                        pair["match"].alias("text"), F.right(pair["gap"], F.lit(32)).alias("before"))

    return bound(pairs, lambda found: F.zip_with(
        found, running(found, 0, lambda at, pair: at + F.length(pair["gap"]) + F.length(pair["match"])), span))


def apart(strict: Column, loose: Column) -> Column:
    """The loose spans that no strict one overlaps: none before them ends later, and none after them starts earlier."""
    def free(spans: Column) -> Column:
        ends = running(spans, 0, lambda end, span: F.when(span["strict"], F.greatest(end, span["end"])).otherwise(end))
        starts = running(F.reverse(spans), 2**31 - 1, lambda start, span: F.when(span["strict"], span["start"]).otherwise(start))
        both = F.arrays_zip(spans.alias("span"), ends.alias("last"), F.reverse(starts).alias("next"))
        return F.transform(F.filter(both, lambda x: ~x["span"]["strict"] & (x["span"]["start"] >= x["last"]) & (x["span"]["end"] <= x["next"])),
                           lambda x: x["span"])

    return bound(F.array_sort(F.concat(strict, loose)), free)


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number fits."""
    def value(character: Column, place: Column) -> Column:
        digit = character.cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(place % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def checked(kind: str, span: Column) -> Column:
    """Whether a strict match holds what its kind needs."""
    digits = F.regexp_replace(span["text"], "[^0-9]", "")
    if kind == "ip":
        return span["text"].rlike(rf"^(?:{BYTE_NUMBER}\.){{3}}{BYTE_NUMBER}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def voted(kind: Kind, strict: bool, span: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"), F.lit(strict).alias("strict"),
                    span["text"].rlike(kind.known).alias("known"), span["before"].rlike(kind.cues).alias("cued"),
                    span["text"].rlike(kind.layout).alias("laid_out"))


def one(function: Callable[..., Column], *first) -> Callable[[Column], Column]:
    """The function with its first arguments set, taking only a span."""
    return lambda span: function(*first, span)


def counted(spans: str, kind: int) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def labeler_reliabilities(patterns: np.ndarray, counts: np.ndarray, passes: int = 50) -> np.ndarray:
    """Probability that spans with each pattern of votes (row) are personal data, by expectation-maximisation.

    Labelers err independently. The start trusts the majority.
    """
    chance = np.clip(patterns.mean(axis=1), 0.05, 0.95)
    for _ in range(passes):
        share = np.clip((chance * counts).sum() / counts.sum(), 0.01, 0.99)
        logit = np.full(len(patterns), math.log(share / (1 - share)))
        yes, no = ((weight @ patterns + 1) / (weight.sum() + 2) for weight in (chance * counts, (1 - chance) * counts))
        logit += patterns @ np.log(yes / no) + (1 - patterns) @ np.log((1 - yes) / (1 - no))
        chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return chance


def span_classifier(votes: DataFrame) -> list[float]:
    """Weights of a logistic model of the votes and the kind (the last is the constant), learned from estimated labels.

    ``votes`` has a kind and the votes for every span. Spans with the same votes are counted first, so the fit sees at most
    sixteen rows for each kind.
    """
    rows = votes.groupBy("kind", *VOTES).count().collect()
    if not rows:
        return [0.0] * (len(VOTES) + len(KINDS) + 1)
    kinds = np.array([row.kind for row in rows])
    patterns, counts = np.array([[row[v] for v in VOTES] for row in rows], float), np.array([row["count"] for row in rows], float)
    chance = np.zeros(len(rows))
    for kind in np.unique(kinds):
        chance[kinds == kind] = labeler_reliabilities(patterns[kinds == kind], counts[kinds == kind])
    inputs = np.hstack([patterns, kinds[:, None] == np.arange(len(KINDS)), np.ones((len(rows), 1))])
    weights, share = np.zeros(inputs.shape[1]), counts / counts.sum()
    for _ in range(100):  # Newton's method with a small penalty
        guess = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (share * (guess - chance)) + 1e-3 * weights
        weights -= np.linalg.solve((inputs.T * (share * guess * (1 - guess))) @ inputs + 1e-3 * np.eye(len(weights)), slope)
    return weights.tolist()


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep``, the strict spans as ``base``, and all spans found as ``spans``.

    Spans are (start, kind, end) in order: characters from 0, the end exclusive, and the kind's place in ``KINDS``. All
    strict spans are kept; a loose one is if the classifier finds it likely and no strict span overlaps it. Null and empty
    texts have no spans. Repeated rows stay. An empty table gives an empty result. Kept columns that are called ``base`` or
    ``spans`` give way to the results; to keep them, pack them into a struct.
    """
    raw = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    none = F.array().cast(SPAN)
    for i, kind in enumerate(KINDS):
        hinted = F.col("text").rlike(kind.hint)
        raw = (raw.withColumn(f"strict{i}", F.when(hinted, matches(F.col("text"), kind.strict, i)).otherwise(none))
               .withColumn(f"loose{i}", F.when(hinted, matches(F.col("text"), kind.loose, i)).otherwise(none)))
    strict = [F.transform(F.filter(f"strict{i}", one(checked, k.name)), one(voted, k, True)) for i, k in enumerate(KINDS)]
    loose = [F.transform(f"loose{i}", one(voted, k, False)) for i, k in enumerate(KINDS)]
    found = stored(raw.select("row", F.array_sort(F.concat(*strict)).alias("strict"), F.concat(*loose).alias("loose")), "personal_data_spans")
    *weights, constant = span_classifier(found.select(F.explode(F.concat("strict", "loose")).alias("span")).select("span.*"))

    def likely(span: Column) -> Column:
        score = F.lit(constant)
        for name, weight in zip(VOTES, weights, strict=False):
            score += F.when(span[name], weight).otherwise(0.0)
        return score + F.element_at(F.array(*map(F.lit, weights[len(VOTES):])), span["kind"] + 1) > 0

    def bare(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))

    base = bare(F.col("strict"))
    added = F.when(F.size("loose") > 0, bare(apart(F.col("strict"), F.filter("loose", likely))))
    kept = [F.col("row")[name].alias(name) for name in keep if name not in ("base", "spans")]
    return found.select(*kept, base.alias("base"), F.coalesce(F.array_sort(F.concat(base, added)), base).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, with commas between."""
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first gives the name."""
    names = F.array(*(F.lit(f"[{kind.name}]") for kind in KINDS))

    def mask(chunk: Column) -> Column:
        """Cut the stretch that a chunk of spans covers out of the text, then read only that."""
        begin = F.try_element_at(chunk, F.lit(1))["at"]
        stretch = F.substring(text, begin + 1, F.greatest(F.array_max(F.transform(chunk, lambda x: x["span"]["end"])) - begin, F.lit(0)))

        def piece(x: Column, source: Column) -> Column:
            gap = F.substring(source, x["at"] - begin + 1, x["span"]["start"] - x["at"])
            return F.when(x["span"]["start"] >= x["at"], F.concat(gap, F.element_at(names, x["span"]["kind"] + 1))).otherwise("")

        return bound(stretch, lambda source: F.array_join(F.transform(chunk, lambda x: piece(x, source)), ""))

    def whole(found: Column) -> Column:
        at = running(found, 0, lambda end, span: F.greatest(end, span["end"]))
        pieces = F.transform(chunks(F.arrays_zip(found.alias("span"), at.alias("at"))), mask)
        return F.concat(F.array_join(pieces, ""), F.substring(text, F.array_max(F.transform(found, lambda span: span["end"])) + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(bound(spans, whole))
