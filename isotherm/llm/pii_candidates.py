"""Spans that might be personal data, and their features, as built-in expressions.

The patterns use possessive quantifiers and start only where a run starts. That finds the same
leftmost matches as their plain forms, but in linear time and without recursion on long runs.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.llm.expressions import let, prefix_scan

_CONTEXT_CHARS = 48
_DIGITS = tuple("0123456789")
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (index % 2 + 1)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes = F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    return F.length(_extract_digits(value)).between(13, 19) & passes


class CandidateGenerator(NamedTuple):
    """Proposes the matches of a pattern, in the texts that contain one of its triggers."""

    kind: str
    triggers: tuple[str, ...]
    pattern: str
    #: Whether a match is personal data whatever its context.
    is_certain: Callable[[Column], Column] | None = None


STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        ("@",),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        _DIGITS,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$"),
    ),
    CandidateGenerator("card", _DIGITS, r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        ("+",),
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)

#: Loose patterns, most of whose matches are harmless. The trees decide.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "mailbox",
        ("dot", "[at]", "(at)"),
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "device",
        (":",),
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)",
    ),
    CandidateGenerator(
        "telephone",
        _DIGITS,
        r"(?<![\w+])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}(?:[ .-]\d{2,8}){0,3}(?!\w)"
        r"|(?<![\w+])\d{9,12}(?!\w)",
    ),
    CandidateGenerator(
        "identity",
        _DIGITS,
        r"(?<!\w)(?:\d{3}[ -]?\d\d[ -]?\d{4}|[A-Z]{1,2}\d{6,9}[A-Z]?)(?!\w)",
    ),
    CandidateGenerator(
        "account",
        _DIGITS,
        r"(?<!\w)(?:[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?|\d(?:[ -]?\d){7,}+)(?!\w)",
    ),
    CandidateGenerator(
        "birthdate", _DIGITS, r"(?<!\w)\d{1,4}[./-]\d\d?[./-]\d{1,4}(?!\w)"
    ),
    CandidateGenerator(
        "secret",
        (*_DIGITS, "AKIA"),
        r"(?<![\w+/-])(?=AKIA|[A-Za-z_+/-]*+\d)[\w+/-]{8,}+",
    ),
)

GENERATORS = STRICT_GENERATORS + LOOSE_GENERATORS
KINDS = tuple(generator.kind for generator in GENERATORS)

#: Words that announce a kind of personal data, or a harmless number.
CONTEXT_KEYWORDS = {
    "mailbox": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "device": ("ip", "ipv6", "mac", "address", "client", "host"),
    "telephone": (
        "phone",
        "call",
        "tel",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "identity": ("ssn", "social security", "passport", "national id", "ausweis", "dni"),
    "account": (
        "card",
        "visa",
        "iban",
        "account",
        "konto",
        "compte",
        "cuenta",
        "tarjeta",
    ),
    "birthdate": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "password",
        "passwd",
        "token",
        "secret",
        "key",
        "bearer",
        "passwort",
        "clave",
    ),
    "harmless": (
        "version",
        "order",
        "invoice",
        "isbn",
        "commit",
        "checksum",
        "serial",
        "part",
    ),
}


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """One generator's matches. Their offsets add up from the lengths of matches and gaps."""

    def located(found: Column) -> Column:
        values, gaps = found["values"], found["gaps"]
        steps = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(steps, operator.add),
            lambda end, i: F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, generator.pattern))
        return F.struct(values.alias("values"), gaps.alias("gaps"))

    matches = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
    proposed = let(let(matches, with_gaps), located)
    if generator.is_certain is None:
        return proposed
    return F.filter(
        proposed, lambda candidate: generator.is_certain(candidate["value"])
    )


def find_candidates(text: Column, generators: tuple[CandidateGenerator, ...]) -> Column:
    """An array of ``kind, start, end, value, before, after``, in code points. They may overlap."""
    proposed = []
    for triggers in dict.fromkeys(generator.triggers for generator in generators):
        triggered = reduce(
            operator.or_, (text.contains(trigger) for trigger in triggers)
        )
        found = (
            _find_matches(text, each)
            for each in generators
            if each.triggers == triggers
        )
        proposed.append(F.when(triggered, F.concat(*found)))
    return F.flatten(F.array_compact(F.array(*proposed)))


def features(candidate: Column) -> Column:
    """Numbers that describe a candidate's format and the words around it."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    cued = {
        name: before.rlike(rf"(?iu)(?<!\pL)(?:{'|'.join(words)})(?!\pL)\D{{0,24}}$")
        for name, words in CONTEXT_KEYWORDS.items()
    }
    is_kind = {each.kind: kind == each.kind for each in LOOSE_GENERATORS}
    classes = (
        r"\d",
        "[A-Z]",
        "[a-f]",
        "[g-z]",
        " ",
        "-",
        r"\.",
        ":",
        "/",
        r"[\[(]",
        "_",
    )
    format_features = [
        *is_kind.values(),
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in classes),
        *(
            F.length(F.regexp_extract(side, r"^\d*", 0))
            for side in (value, F.reverse(value))
        ),
        value.startswith("0"),
    ]
    context_features = [
        reduce(
            operator.or_, (matches & cued[name] for name, matches in is_kind.items())
        ),
        cued["harmless"],
        before.rlike(r"""[=:] ?["']?$"""),
        before.rlike(r"(?:\d |\w[./:-])$"),
        after.rlike(r"^(?: \d|[./:@-]\w)"),
        after.rlike(r"^ ?(?:[%€$]|(?:km|kg|EUR|USD|bytes|units|people)\b)"),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )
