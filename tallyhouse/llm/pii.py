"""Detect and mask personally identifiable information (PII).

A single Aho-Corasick pass finds the anchors of every PII type: at-signs, digits, URL schemes and
cue words. Parsers run only at those anchors, so the runtime is linear in text length for any input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import digits, hexdigits
from typing import NamedTuple

from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import pii_parsers as parsers
from tallyhouse.llm.frames import make_arrow_udf, text_column


class PiiType(NamedTuple):
    """A PII category, its parser and the strings that trigger the parser.

    `anchors` match anywhere; `cues` match only as whole words in lower, upper or title case.
    """

    name: str
    parse: Callable[[str, int, int, int], parsers.ParseResult]
    anchors: Sequence[str] = ()
    cues: Sequence[str] = ()


# PII types that can be identified by format alone.
BASE_PII_TYPES = (
    PiiType("email", parsers.email, ["@"]),
    PiiType("ip", parsers.ipv4, [f".{digit}" for digit in digits]),
    PiiType("card", parsers.card, list(digits)),
    PiiType("phone", parsers.phone, [f"+{digit}" for digit in digits]),
)
PII_TYPES = (
    *BASE_PII_TYPES,
    PiiType(
        "local_phone",
        parsers.local_phone,
        cues=["tel", "phone", "telephone", "mobile", "fax"],
    ),
    PiiType("ipv6", parsers.ipv6, [f":{digit}" for digit in hexdigits]),
    PiiType("login", parsers.login, ["://"]),
    PiiType(
        "street", parsers.street, cues=["street", "avenue", "road", "boulevard", "lane"]
    ),
    PiiType("iban", parsers.iban, cues=["iban", "account"]),
    PiiType("ssn", parsers.ssn, cues=["ssn", "social security"]),
    PiiType("account", parsers.account, cues=["account", "acct"]),
    PiiType(
        "secret",
        parsers.secret,
        cues=["password", "passwd", "secret", "token", "key", "apikey"],
    ),
)


def find_pii_spans(column: str = "text") -> Column:
    """Return the PII spans in each full text as an array of (kind, start, end).

    Offsets are in code points and `end` is exclusive. Spans are sorted in `PII_TYPES` order, then
    by start. Matches of one type are leftmost and non-overlapping, and substrings of a match that
    fails validation aren't retried. Different types may overlap. Null and empty texts have no spans.

    Rows are processed independently: duplicate rows get identical spans, other columns are ignored,
    and empty input produces empty output. Even a very long text is held in memory in full and
    scanned once for anchors.
    """
    return_type = "array<struct<kind: string, start: long, end: long>>"
    return make_arrow_udf(find_spans, return_type)(text_column(column))


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace PII in `text` with a type placeholder such as `<EMAIL>`, and update `n_chars`.

    Overlapping spans are merged and take the type of the first. All rows and columns are preserved,
    and a null text stays null with its `n_chars` unchanged.
    """
    text = F.make_valid_utf8(F.col("text").cast("string"))
    masked = docs.withColumn("text", make_arrow_udf(_mask_text, "string")(text))
    if "n_chars" not in docs.columns:
        return masked
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.coalesce(length, "n_chars"))


def _build_automaton() -> Automaton:
    automaton = Automaton()
    for type_index, pii_type in enumerate(PII_TYPES):
        cues = {
            convert_case(cue)
            for cue in pii_type.cues
            for convert_case in (str.lower, str.upper, str.title)
        }
        for anchor in (*pii_type.anchors, *cues):
            entry = (type_index, len(anchor), anchor in cues)
            automaton.add_word(anchor, (*automaton.get(anchor, ()), entry))
    automaton.make_automaton()
    return automaton


_ANCHOR_AUTOMATON = _build_automaton()


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the PII spans in a single text. See `find_pii_spans`."""
    min_starts, spans = [0] * len(PII_TYPES), []
    for last_index, entries in _ANCHOR_AUTOMATON.iter(text):
        for type_index, length, is_cue in entries:
            start, end = last_index + 1 - length, last_index + 1
            if start < min_starts[type_index]:
                continue
            if is_cue and (
                text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()
            ):
                continue
            if parsed := PII_TYPES[type_index].parse(
                text, start, end, min_starts[type_index]
            ):
                start, min_starts[type_index], is_valid = parsed
                if is_valid:
                    spans.append((type_index, start, min_starts[type_index]))
    return [
        (PII_TYPES[type_index].name, start, end)
        for type_index, start, end in sorted(spans)
    ]


def _mask_text(text: str | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for type_name, start, end in sorted(find_spans(text), key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{type_name.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
