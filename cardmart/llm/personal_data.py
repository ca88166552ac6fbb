r"""Finding personal data in texts.

A regular expression proposes spans of each kind, a checksum or range test
confirms them, and words nearby raise their score.  Kinds whose pattern alone says
little (social security numbers) only count with such a word.

Everything is column expressions.  Places are worked out from what lies between the
matches: a text split by a pattern gives the gaps, so a match starts where the
lengths of all gaps and matches before it add up to.  Places count characters
(code points), ends are exclusive.

The patterns begin where a run of their characters begins (or where the last match
ended) and never give back what they have taken, which makes no difference to the matches
but keeps the search linear on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a match that are searched for context words.
CONTEXT = 40

#: What a context word adds to a score.
CONTEXT_BONUS = 0.3

#: Least score of a span that counts.
ACCEPTED = 0.5


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    must_hold: str  # text that every match holds, or a short pattern for it
    confirm: Callable[[Column], Column]
    score: float
    context: str  # words that speak for this kind


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_card(text: Column) -> Column:
    digits = _digits(text)
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def mod97(account: Column) -> Column:
    """Whether an international bank account number has valid check digits: the
    first four characters go to the end, letters count as 10 to 35, and the number
    leaves 1 when divided by 97."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    values = F.transform(F.split(moved, ""), lambda c: F.ascii(c) - F.when(c < "A", 48).otherwise(55))
    return F.aggregate(values, F.lit(0), lambda left, v:
                       ((left * F.when(v > 9, 100).otherwise(10) + v) % 97).cast("int")) == 1


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", lambda m: F.lit(True), 0.9, "mail|contact|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
         lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"),
         0.6, "address|server|host|ip"),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,}+", r"[0-9][\x20-]?[0-9]", _is_card,
         0.7, "card|credit|visa|pay|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+",
         lambda m: F.length(_digits(m)).between(8, 15), 0.6, "call|phone|tel|fax|mobil"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         "[A-Z]{2}[0-9]{2}", mod97, 0.9, "iban|account|bank|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         "[0-9]-[0-9]{2}-[0-9]", lambda m: F.lit(True), 0.3, "ssn|social security"),
)

#: Kinds that count without context, in the order in which they are listed.
BASE = ("email", "ip", "card", "phone")


def _holds(text: Column, kind: Kind) -> Column:
    quick = F.contains(text, F.lit(kind.must_hold)) if len(kind.must_hold) == 1 else text.rlike(kind.must_hold)
    return quick & text.rlike(kind.pattern)


def _spans(kind: Kind) -> Column:
    """array<struct<start, end, score>> from the kind's matches and gaps."""
    match, before, after = (f"_{kind.name}_{x}" for x in ("match", "gaps", "after"))

    def judged(x: Column) -> Column:
        near = F.lower(F.concat_ws(" ", F.right(x[before], F.lit(CONTEXT)), F.left(x[after], F.lit(CONTEXT))))
        score = F.lit(kind.score) + F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.length(x[before]).alias("gap"), F.length(x[match]).alias("size"),
                        F.when(kind.confirm(x[match]), F.least(score, F.lit(1.0))).otherwise(0.0).alias("score"))

    def add(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + x["gap"]
        span = F.struct(start.alias("start"), (start + x["size"]).alias("end"), x["score"].alias("score"))
        return F.struct((start + x["size"]).alias("at"),
                        F.when(x["score"] >= ACCEPTED, F.concat(so_far["found"], F.array(span)))
                        .otherwise(so_far["found"]).alias("found"))

    parts = F.slice(F.arrays_zip(match, before, after), F.lit(1), F.size(match))
    none = F.expr("cast(array() as array<struct<start: int, end: int, score: double>>)")
    return F.aggregate(F.transform(parts, judged), F.struct(F.lit(0).alias("at"), none.alias("found")),
                       add, lambda so_far: so_far["found"])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus one column of spans for each kind,
    array<struct<start, end, score>> in order of place.  A null text has none."""
    full, kept = F.coalesce(F.col(text), F.lit("")), [c for c in docs.columns if c != text]
    none = F.expr("cast(array() as array<string>)")
    cut = {}
    for kind in KINDS:
        there = _holds(full, kind)
        cut[f"_{kind.name}_match"] = F.when(there, F.regexp_extract_all(full, F.lit(kind.pattern), F.lit(0))
                                            ).otherwise(none)
        cut[f"_{kind.name}_gaps"] = F.when(there, F.split(full, kind.pattern, -1)).otherwise(none)
    split = docs.select(*kept, *[c.alias(name) for name, c in cut.items()])
    nexts = {f"_{k.name}_after": F.slice(F.col(f"_{k.name}_gaps"), F.lit(2), F.size(f"_{k.name}_gaps"))
             for k in KINDS}
    return split.select("*", *[c.alias(name) for name, c in nexts.items()]).select(
        *kept, *[_spans(k).alias(k.name) for k in KINDS])


def _listed(names) -> Column:
    """Spans of these kinds as ``kind:start:end``, by kind and place, with commas between."""
    def written(name: str) -> Column:
        return F.transform(name, lambda s: F.concat_ws(":", F.lit(name), s["start"], s["end"]))

    return F.array_join(F.flatten(F.array(*map(written, names))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, score): counts, a
    fingerprint of the kinds that need no context, all spans, and the highest
    score in the text (null without spans).  One row for every row of ``docs``."""
    found = find_personal_data(docs.select("doc_id", "text"))
    best = F.array_max(F.flatten(F.array(*[F.transform(k.name, lambda s: s["score"]) for k in KINDS])))
    return found.select(
        "doc_id", *[F.size(name).cast("long").alias(f"n_{name}") for name in BASE],
        F.sha2(_listed(BASE), 256).alias("base_sha256"),
        _listed([k.name for k in KINDS]).alias("spans"), best.alias("score"))
