"""Personal data in texts, found by labelers whose reliability is learnt without labels.

Regular expressions propose spans.  Three labelers vote on each: its exact format, a gazetteer of codes
that real values begin or end with, and the words before it.  Expectation-maximisation over the counts of
all voting patterns in the corpus estimates how far each labeler can be trusted for each kind, and thereby
how likely each pattern is to mark personal data.  A logistic classifier fitted to these probabilities
decides on every span.  Spans of the four strict kinds that pass their check are always kept.

Everything per text is an SQL expression; only the counts of voting patterns, at most eight for a kind,
reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartet.llm.spans import apart, bound, find_spans, in_order, mask_spans, no_spans, pages, part

#: Strict kinds.  Possessive repeats keep the search linear; a match may start where the last one ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
STRICT = ["email", "ip", "card", "phone"]

#: Looser kinds, kept only if the classifier says so: an address spelt out, a national phone number and
#: an identity number.
SPELT_EMAIL = (
    r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?[(\[]at[)\]] ?[a-z0-9-]++(?: ?(?:[(\[]dot[)\]]|\.) ?[a-z0-9-]++)++"
)
LOCAL_PHONE = r"(?<![A-Za-z0-9+.)-])(?<!\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![A-Za-z0-9-])"
ID_NUMBER = r"(?<![A-Za-z0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9-])"
LOOSE = ["spelt_email", "local_phone", "id_number"]
#: What every text with a looser kind contains.
LOOSE_HINT = r"(?i)[0-9]{3}[ .)-]|[(\[]at[)\]]"

#: What real values of a kind look like at one end: common top-level domains; issuers' first digits; first
#: digits of area codes; area numbers in use.
GAZETTEER = {
    "spelt_email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu)$",
    "local_phone": r"^\(?[2-9][0-9]{2}",
    "id_number": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
}
#: The exact format of a kind.
FORMAT = {
    "spelt_email": r"(?i)[(\[]at[)\]].+[(\[]dot[)\]]",
    "local_phone": r"^(?:\([0-9]{3}\) ?[0-9]{3}-|([0-9]{3})([ .-])[0-9]{3}\2)[0-9]{4}$",
    "id_number": r"^[0-9-]{11}$",
}
#: Words that announce personal data, in English, German, French and Spanish.
CUES = (
    r"(?i)\b(?:e-?mail|mail|contact|kontakt|contacto|phone|tel|telefon|telefono|mobile|call|fax|whatsapp|"
    r"ssn|social security|id no|passport|ausweis|adresse|address)\b"
)
CUE_REACH = 32


def strict_spans(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers whose values pass the check of their kind."""
    digits = lambda s: F.regexp_replace(s["match"], "[^0-9]", "")
    some = text.rlike("[0-9]")
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return F.concat(
        find_spans(text, EMAIL, "email", text.contains("@")),
        F.filter(find_spans(text, IP, "ip", some), lambda s: s["match"].rlike(rf"^{part}(?:\.{part}){{3}}$")),
        F.filter(
            find_spans(text, CARD, "card", some),
            lambda s: F.length(digits(s)).between(14, 19) & F.call_function("luhn_check", digits(s)),
        ),
        F.filter(find_spans(text, PHONE, "phone", text.contains("+")), lambda s: F.length(digits(s)).between(10, 15)),
    )


def _loose_spans(text: Column) -> Column:
    return F.when(
        text.rlike(LOOSE_HINT),
        F.concat(
            find_spans(text, SPELT_EMAIL, "spelt_email", text.rlike(r"(?i)[(\[]at[)\]]")),
            find_spans(text, LOCAL_PHONE, "local_phone", text.rlike("[0-9]{3}[ .-][0-9]{4}")),
            find_spans(text, ID_NUMBER, "id_number", text.rlike("[0-9]{3}-[0-9]{2}-")),
        ),
    ).otherwise(no_spans())


def _with_pages(text: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the text's pages where it may hold loose spans, else null."""
    return F.when(text.rlike(LOOSE_HINT), bound(pages(text), use))


def _votes(paged: Column, span: Column) -> Column:
    """The votes of format, gazetteer and context on a loose span, as bits 0 to 2 of a number."""
    before = part(paged, F.greatest(span["start"] - CUE_REACH, F.lit(0)), span["start"])
    of_kind = lambda rules: F.coalesce(
        *(F.when(span["kind"] == kind, span["match"].rlike(rule)) for kind, rule in rules.items()), F.lit(False)
    )
    return of_kind(FORMAT).cast("int") + 2 * of_kind(GAZETTEER).cast("int") + 4 * before.rlike(CUES).cast("int")


def _bits(votes: int) -> list[int]:
    return [votes >> i & 1 for i in range(3)]


def estimate_reliability(counts: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """The probability that spans with each voting pattern are personal data, by expectation-maximisation.

    ``counts``: how often each pattern occurs.  Labelers are taken to err independently.  Estimates start
    from labelers that are right four times out of five and count as if ten spans had confirmed that.
    """
    right = [[0.2, 0.8] for _ in range(3)]  # per labeler: its share of yes votes on other spans and on true ones
    prior = 0.5
    belief = {}
    for _ in range(rounds):
        for votes in range(8):
            odds = prior / (1 - prior)
            for (other, true), bit in zip(right, _bits(votes)):
                odds *= true / other if bit else (1 - true) / (1 - other)
            belief[votes] = odds / (1 + odds)
        total = sum(counts.values())
        found = sum(n * belief[v] for v, n in counts.items())
        prior = (found + 5) / (total + 10)
        for i, rates in enumerate(right):
            yes = {v: n for v, n in counts.items() if _bits(v)[i]}
            rates[1] = (sum(n * belief[v] for v, n in yes.items()) + 8) / (found + 10)
            rates[0] = (sum(n * (1 - belief[v]) for v, n in yes.items()) + 2) / (total - found + 10)
    return belief


@dataclass(frozen=True)
class SpanClassifier:
    """Per loose kind: a bias and a weight for each labeler's vote."""

    weights: dict[str, tuple[float, float, float, float]]

    def accepts(self, votes: Column, kind: Column, threshold: float) -> Column:
        """Whether a span's probability reaches the threshold."""
        bit = lambda i: F.shiftright(votes, i).bitwiseAND(F.lit(1))
        scores = [F.when(kind == k, b + sum(w * bit(i) for i, w in enumerate(ws))) for k, (b, *ws) in self.weights.items()]
        return F.coalesce(*scores, F.lit(-math.inf)) >= math.log(threshold / (1 - threshold))


def fit_classifier(docs: DataFrame, text_col: str = "text", steps: int = 400) -> SpanClassifier:
    """A classifier of loose spans, learnt from the voting patterns in all texts."""
    judged = lambda paged: F.transform(
        _loose_spans(F.col("text")), lambda s: F.struct(s["kind"].alias("kind"), _votes(paged, s).alias("votes"))
    )
    spans = docs.select(F.col(text_col).alias("text")).select(F.inline(_with_pages(F.col("text"), judged)))
    patterns = spans.groupBy("kind", "votes").count().collect()
    weights = {}
    for kind in LOOSE:
        counts = {row["votes"]: row["count"] for row in patterns if row["kind"] == kind}
        belief = estimate_reliability(counts)
        w = [0.0] * 4
        examples = [([1, *_bits(v)], belief[v], counts.get(v, 0) + 1) for v in range(8)]
        total = sum(n for *_, n in examples)
        for _ in range(steps):
            for x, target, n in examples:
                p = 1 / (1 + math.exp(-sum(a * b for a, b in zip(w, x))))
                w = [a + 4 * n / total * (target - p) * b for a, b in zip(w, x)]
        weights[kind] = tuple(w)
    return SpanClassifier(weights)


def personal_spans(text: Column, classifier: SpanClassifier, threshold: float = 0.9) -> tuple[Column, Column]:
    """Strict spans, and loose ones apart from them that the classifier accepts; each in order.

    A null text has none.  Offsets count code points of the whole text.
    """
    strict = in_order(strict_spans(text), STRICT)
    accepted = lambda paged: F.filter(
        _loose_spans(text), lambda s: classifier.accepts(_votes(paged, s), s["kind"], threshold)
    )
    return strict, in_order(F.coalesce(_with_pages(text, accepted), no_spans()), LOOSE)


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: (id, ``strict``, ``spans``): arrays of spans by start; ``spans`` holds the strict ones too.

    Null and empty texts have no spans.  Rows that repeat an id, or have none, are each searched.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    strict, loose = personal_spans(text, classifier)
    found = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).select(
        "doc", strict.alias("strict"), loose.alias("loose")
    )
    every = in_order(F.concat("strict", apart(F.col("loose"), F.col("strict"))), STRICT + LOOSE)
    return found.select(F.col("doc").alias(id_col), "strict", every.alias("spans"))


def mask_personal_data(text: Column, classifier: SpanClassifier) -> Column:
    """The text with its personal data replaced by the kind in brackets; a null text stays null."""
    strict, loose = personal_spans(text, classifier)
    every = in_order(F.concat(strict, loose), STRICT + LOOSE)
    masked = F.transform(F.array(every), lambda spans: mask_spans(text, spans))  # binds the spans to one evaluation
    return F.when(text.isNotNull(), F.element_at(masked, 1))
