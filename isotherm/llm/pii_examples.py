"""Labelled PII training examples for when no annotated corpus is available. All values are synthetic."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.expressions import nested_literal
from isotherm.llm.pii_candidates import CONTEXT_KEYWORDS

#: Characters to sample from for each format placeholder.
_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}

#: Formats labelled as PII unless preceded by a non-PII keyword.
_DISTINCTIVE_FORMATS = {
    "mailbox": (
        "????? [at] ?????? [dot] com",
        "???.?????(at)?????.org",
        "???? at ??????? dot net",
        "??????## at ???? dot ?? dot ??",
    ),
    "device": (
        "2001:%%%:%%%%:%%%%:%%:%%%%:%%%:%%%%",
        "fe80::%%%%:%%%:%%%%:%%%%",
        "2%%%:%%%::%%%%:%%%",
        "%%:%%:%%:%%:%%:%%",
    ),
    "telephone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    "identity": ("###-##-####", "^^######^"),
    "account": (
        "DE## #### #### #### #### ##",
        "GB## ^^^^ #### #### #### ##",
        "ES" + "#" * 22,
    ),
    "secret": ("AKIA" + "&" * 16, "???_" + "*" * 36, "??-" + "*" * 32),
}

#: Formats labelled as PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_FORMATS = {
    "telephone": ("##########", "###-####", "### ### ###", "0##########"),
    "identity": ("#########", "^########", "### ## ####"),
    "account": (
        "#" * 8,
        "#" * 12,
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
    ),
    "birthdate": ("19##-0#-1#", "1#/0#/19##", "2#.1#.19##", "#/#/##"),
    "secret": (
        "%" * 18,
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "^??????##",
        "????#???#",
        "*" * 12,
    ),
}

#: Hard negatives: formats that resemble PII but are never labelled as PII.
_NON_PII_FORMATS = (
    "#.##.#",
    "##.###.###.####",
    "###.###.##.###",
    "1#:3#:0#",
    "19##-20##",
    "###-###",
    "##.##",
    "###.######",
    "## ### ###",
    "## ## ##",
    "978-#-###-#####-#",
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    "??????-##",
    "????/????#/??????",
    "#" * 26,
    "???? at ??????.com",
)

_FILLERS = (
    "",
    "???? ?? ",
    "^???, ??????? ??? ",
    "?????.\n",
    "in #### the ????? ",
    "??? | ",
)
_SEPARATORS = (" ", ": ", "=", ' = "', " is ", " number ", " no. ", " on ")
_SUFFIXES = ("", ".", ", ??? ????", " ????? ?? ???", '" ????', "\n^????", "!! ???")


def _build_templates() -> list[dict]:
    """Combine each format with each keyword context and the resulting kind (``None`` if not PII)."""
    templates = []
    for formats_by_kind in (_DISTINCTIVE_FORMATS, _AMBIGUOUS_FORMATS):
        for kind, kind_formats in formats_by_kind.items():
            default_kind = kind if formats_by_kind is _DISTINCTIVE_FORMATS else None
            contexts = [
                (CONTEXT_KEYWORDS[kind], kind),
                (CONTEXT_KEYWORDS["harmless"], None),
                *[((), default_kind)] * 2,
            ]
            templates += [
                (fmt, *context) for fmt in kind_formats for context in contexts
            ]
    templates += [
        (fmt, keywords, None)
        for fmt in _NON_PII_FORMATS
        for keywords in (CONTEXT_KEYWORDS["harmless"], (), ())
    ]
    return [dict(zip(("format", "cues", "kind"), template)) for template in templates]


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``text, spans`` rows, each with one synthetic value surrounded by random words.

    ``spans`` holds the value's ``kind, start, end`` if it is PII, and is empty otherwise.
    """

    def random_index(n: Column, *salt: Column) -> Column:
        return F.pmod(
            F.xxhash64("id", F.lit(seed), *salt), F.greatest(n, F.lit(1))
        ).cast("int")

    def random_choice(choices: Column | Sequence[str], salt: str) -> Column:
        choices = (
            choices
            if isinstance(choices, Column)
            else nested_literal(choices, "array<string>")
        )
        return F.get(choices, random_index(F.size(choices), F.lit(salt)))

    def render(template: Column, salt: str) -> Column:
        def fill_placeholder(character: Column, index: Column) -> Column:
            alphabet = F.coalesce(
                nested_literal(_ALPHABETS, "map<string,string>")[character], character
            )
            return alphabet.substr(
                random_index(F.length(alphabet), F.lit(salt), index) + 1, F.lit(1)
            )

        return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")

    templates = nested_literal(
        _build_templates(),
        "array<struct<format string, cues array<string>, kind string>>",
    )
    keyword_prefix = F.concat(
        random_choice(F.col("form.cues"), "cue"), random_choice(_SEPARATORS, "link")
    )
    parts = (
        spark.range(n_examples)
        .withColumn("form", random_choice(templates, "form"))
        .select(
            "form.kind",
            F.concat_ws(
                "", render(random_choice(_FILLERS, "filler"), "lead"), keyword_prefix
            ).alias("lead"),
            render(F.col("form.format"), "value").alias("value"),
            render(random_choice(_SUFFIXES, "ending"), "tail").alias("tail"),
        )
    )
    end = F.length("lead") + F.length("value")
    span = F.struct("kind", F.length("lead").alias("start"), end.alias("end"))
    spans = F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span)))
    return parts.select(
        F.concat("lead", "value", "tail").alias("text"), spans.alias("spans")
    )
