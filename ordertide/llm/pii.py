"""Detect and redact PII: regexes find candidate spans, validators check them, and context words adjust the score."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ordertide.llm.tasks import map_texts

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)
_LETTERS = regex.compile(r"\p{L}+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def _extract_digits(candidate: str) -> list[int]:
    return [int(char) for char in candidate if char.isdigit()]


def is_card_number(candidate: str) -> bool:
    """Return whether the candidate has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(candidate)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + doubled_sum) % 10 == 0


def is_iban(candidate: str) -> bool:
    """Return whether the candidate has 15 to 34 alphanumeric characters and passes the ISO 7064 mod-97 check."""
    normalized = candidate.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4])
    return 15 <= len(normalized) <= 34 and int(digits) % 97 == 1


def is_ipv4(candidate: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(candidate: str) -> bool:
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return sum(map(bool, candidate.split(":"))) >= 3


def is_phone_number(candidate: str) -> bool:
    return 10 <= len(_extract_digits(candidate)) <= 15


def is_social_security_number(candidate: str) -> bool:
    area, group, serial = map(int, candidate.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def looks_random(candidate: str) -> bool:
    return (
        len(set(candidate)) >= 10
        and any(map(str.isdigit, candidate))
        and any(map(str.isalpha, candidate))
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    `pattern` finds non-overlapping candidate spans from left to right. Candidates that fail the `confirm` validator
    are dropped without retrying a shorter match. The rest start at `score`, which is increased if a `context` word
    is nearby and decreased if a `counter_context` word is. `hint` is a cheap RE2 prefilter: texts that do not match
    it are skipped.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    confirm: Callable[[str], bool] = bool
    context: str = ""
    counter_context: str = ""

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                yield Span(self.kind, *match.span(), self._score(text, *match.span()))

    def _score(self, text: str, start: int, end: int) -> float:
        nearby_text = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
        nearby_words = set(_LETTERS.findall(nearby_text.lower()))
        bonus = 0 if nearby_words.isdisjoint(self.context.split()) else CONTEXT_BONUS
        penalty = (
            0
            if nearby_words.isdisjoint(self.counter_context.split())
            else CONTEXT_PENALTY
        )
        return round(min(1.0, self.score + bonus - penalty), 6)


_CARD_CONTEXT_WORDS = "card credit debit visa mastercard amex cvv karte carte tarjeta"
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone mobile cell call fax telefon téléphone teléfono"
)
_NEGATIVE_CONTEXT_WORDS = "order invoice serial isbn sku part tracking"

# These scores stay at or above MIN_SCORE even with a context penalty. The lookbehinds do not affect the matches;
# they stop the regex engine from retrying at every character of a long run of letters or digits.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.9,
        context="email mail contact write courriel correo",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]+\.[0-9]",
        score=0.7,
        confirm=is_ipv4,
        context="ip address host server client login",
        counter_context="version release build section chapter",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint=r"(?:[0-9][ -]?){14}",
        score=0.8,
        confirm=is_card_number,
        context=_CARD_CONTEXT_WORDS,
        counter_context=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.7,
        confirm=is_phone_number,
        context=_PHONE_CONTEXT_WORDS,
    ),
)

# Recognizers with a base score below MIN_SCORE need a nearby context word to reach the threshold.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b(?<! [A-Z]+)",
        hint=r"[A-Z]{2}[0-9]{2}",
        score=0.9,
        confirm=is_iban,
        context="iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "embedded_card",
        r"(?<![0-9])[2-6][0-9]{3}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
        hint=r"(?:[0-9][ -]?){15}",
        score=0.6,
        confirm=is_card_number,
        context=_CARD_CONTEXT_WORDS,
        counter_context=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        hint=r":[0-9A-Fa-f]*:",
        score=0.6,
        confirm=is_ipv6,
        context="ip ipv address host server client login",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=r"[0-9]-[0-9]{2}-[0-9]",
        score=0.4,
        confirm=is_social_security_number,
        context="ssn social security taxpayer",
        counter_context=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"(?<![\w+-])(?:\([0-9]{3,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])",
        hint=r"[0-9]{3}[ .-]?[0-9]{4}",
        score=0.3,
        confirm=is_phone_number,
        context=_PHONE_CONTEXT_WORDS,
        counter_context=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        hint=r"[0-9][A-Za-z0-9_-]{9}|[A-Za-z0-9_-]{9}[0-9]",
        score=0.3,
        confirm=looks_random,
        context="token secret password passwd key apikey bearer credential",
        counter_context="commit checksum digest sha",
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS
BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)


def detect_pii(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `pii` column with the (kind, start, end, score) of each span that scores at least `min_score`.

    Positions are 0-based code point offsets with an exclusive end. Spans are sorted by start, then by the order of
    `recognizers`. Spans of different kinds may overlap, but one nested in an earlier span is dropped unless its kind
    is in BASE_KINDS. Null or empty text has no spans. Rows are processed independently, without a shuffle, in time
    linear in the text length.

    Duplicate rows get identical results, empty input gives empty output, and an existing `pii` column is overwritten.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_find_spans(texts, recognizers, min_score), _SPANS_ARROW_TYPE)

    return docs.withColumn(
        "pii", map_texts(docs.sparkSession, text, detect_batch, _SPANS_SCHEMA)
    )


def redact_pii(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `<EMAIL>`. Overlapping spans share a tag; nulls stay null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, texts.to_pylist(), _find_spans(texts, recognizers, min_score)),
            pa.string(),
        )

    redacted_text = map_texts(docs.sparkSession, text, redact_batch, "string")
    return docs.withColumn(text, when(col(text).isNotNull(), redacted_text))


def _find_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.hint)
        ).to_pylist():
            spans_by_row[row] += (
                span
                for span in recognizer.spans(texts[row].as_py())
                if span.score >= min_score
            )
    return [
        list(_drop_nested_spans(sorted(spans, key=lambda span: span.start)))
        for spans in spans_by_row
    ]


def _drop_nested_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in spans:
        if span.end > max_end or span.kind in BASE_KINDS:
            yield span
        max_end = max(max_end, span.end)


def _redact(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"<{span.kind.upper()}>"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
