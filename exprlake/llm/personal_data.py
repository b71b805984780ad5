"""Personal data in texts, found with built-in functions alone and without a shuffle.

For each kind, a pattern proposes spans, a validator confirms them, and the words nearby raise or
lower their score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.llm import checksums
from exprlake.llm.expressions import let, prefix_scan
from exprlake.llm.words import sanitize_text

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    ``pattern`` is a Java regular expression that cannot match the empty string, and ``hint`` a
    cheaper one without which the text is not searched. A confirmed span starts at ``score``, gains
    from any of the ``supporting`` words and loses from any of the ``opposing`` ones. Spans of a
    ``certain`` kind are reported whatever their score.
    """

    kind: str
    pattern: str
    score: float
    supporting: Sequence[str]
    opposing: Sequence[str] = ()
    confirm: Callable[[Column], Column] = F.isnotnull
    hint: str = "[0-9]"
    certain: bool = False


# Possessive quantifiers keep Java from recursing on long runs, and the look-behinds keep it from
# trying a run again from each of its characters. Neither changes what is found.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.7,
        supporting=(
            "email",
            "e-mail",
            "mail",
            "contact",
            "write",
            "courriel",
            "correo",
        ),
        opposing=("ssh", "git", "placeholder"),
        hint="@",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.6,
        supporting=("ip", "address", "host", "server", "client", "login"),
        opposing=("version", "release", "section", "build"),
        confirm=checksums.has_byte_parts,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=0.7,
        supporting=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "karte",
            "carte",
            "tarjeta",
        ),
        opposing=("isbn", "order", "tracking", "serial"),
        confirm=lambda span: checksums.has_digit_count(span, 13, 19)
        & checksums.passes_luhn(span),
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.6,
        supporting=(
            "phone",
            "call",
            "tel",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
        opposing=("sum", "total", "offset"),
        confirm=lambda span: checksums.has_digit_count(span, 9, 15),
        certain=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        score=0.7,
        supporting=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        opposing=("serial", "checksum"),
        confirm=checksums.passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.4,
        supporting=("ssn", "social security", "taxpayer"),
        opposing=("part", "order", "serial"),
        confirm=lambda span: ~span.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        score=0.3,
        supporting=("routing", "aba", "wire"),
        opposing=("order", "serial"),
        confirm=checksums.passes_routing_check,
    ),
)


def _score(recognizer: Recognizer, context: Column) -> Column:
    def mentions(words: Sequence[str]) -> Column:
        quoted = "|".join(rf"\Q{word}\E" for word in words)
        found = context.rlike(rf"(?iu)(?<!\p{{L}})(?:{quoted})(?!\p{{L}})")
        return found.cast("int") if words else F.lit(0)

    balance = mentions(recognizer.supporting) - mentions(recognizer.opposing)
    score = F.round(recognizer.score + CONTEXT_WEIGHT * balance, 6)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), score))


def _build_validated_spans(
    recognizer: Recognizer, matches: Column, gaps: Column
) -> Column:
    """Spans from the matches and the text around them, whose lengths add up to the offsets."""

    def span(end: Column, index: Column) -> Column:
        reach = F.lit(CONTEXT_CHARS)
        context = F.concat_ws(
            " ", F.right(gaps[index], reach), F.left(gaps[index + 1], reach)
        )
        found = F.struct(
            F.lit(recognizer.kind).alias("kind"),
            (end - F.length(matches[index])).alias("start"),
            end.alias("end"),
            let(context, lambda nearby: _score(recognizer, nearby)).alias("score"),
        )
        return F.when(recognizer.confirm(matches[index]), found)

    strides = F.transform(
        matches, lambda match, index: F.length(gaps[index]) + F.length(match)
    )
    return F.transform(prefix_scan(add, strides), span)


def _find_recognizer_spans(
    recognizer: Recognizer, text: Column, is_hinted: Column, min_score: float
) -> Column:
    def locate(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        spans = let(
            gaps, lambda around: _build_validated_spans(recognizer, matches, around)
        )
        least = 0.0 if recognizer.certain else min_score
        return F.when(
            F.size(matches) > 0, F.filter(spans, lambda span: span.score >= least)
        )

    found = let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate)
    return F.coalesce(F.when(is_hinted, found), F.array().cast(_SPANS_SCHEMA))


def detect_pii_spans(
    text: Column | str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """An array of ``kind``, ``start``, ``end`` and ``score``, by recognizer and then by start.

    Offsets count code points, and ends are exclusive. Matches of one kind are the leftmost that
    do not overlap, and one that its validator refuses is not tried again in a shorter form.
    Different kinds may overlap. The context ends at the neighbouring match of the same kind.
    """
    hints = list(dict.fromkeys(recognizer.hint for recognizer in recognizers))

    def search(plain: Column) -> Column:
        def all_kinds(hinted: Column) -> Column:
            found = {hint: hinted[place] for place, hint in enumerate(hints)}
            kinds = (
                _find_recognizer_spans(r, plain, found[r.hint], min_score)
                for r in recognizers
            )
            return F.concat(*kinds)

        return let(F.array(*map(plain.rlike, hints)), all_kinds)

    return let(sanitize_text(text), search)


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """The text with ``[kind]`` in place of each span. Overlapping spans share the first's tag."""

    def rewrite(chars: Column, ordered: Column, hidden_to: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            part = F.slice(chars, (start + 1).cast("int"), (end - start).cast("int"))
            return F.array_join(part, "")

        def up_to_tag(span: Column, index: Column) -> Column:
            tagged = F.format_string(
                "%s[%s]", between(hidden_to[index], span.start), span.kind
            )
            return F.when(span.start >= hidden_to[index], tagged)

        rest = between(F.element_at(hidden_to, -1), F.size(chars))
        return F.concat(F.array_join(F.transform(ordered, up_to_tag), ""), rest)

    def with_spans(ordered: Column) -> Column:
        ends = F.array_prepend(
            prefix_scan(F.greatest, ordered["end"]), F.lit(0).cast("long")
        )
        chars = F.split(sanitize_text(text), "")
        rewritten = let(chars, lambda c: let(ends, lambda e: rewrite(c, ordered, e)))
        return F.coalesce(F.when(F.size(ordered) > 0, rewritten), text)

    fields = ("start", "end", "kind")
    by_start = F.transform(
        spans, lambda span: F.struct(*(span[x].alias(x) for x in fields))
    )
    return let(F.sort_array(by_start), with_spans)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Give every row its ``doc_id`` and the ``spans`` of :func:`personal_spans`.

    Null and empty texts have no spans. Repeated rows stay repeated, other columns are ignored,
    and no rows give no rows.
    """
    return docs.select(
        "doc_id", detect_pii_spans("text", recognizers, min_score).alias("spans")
    )
