"""Personal data in texts, also where it is disguised, with exact source positions.

E-mail addresses, IP addresses, card numbers and phone numbers are found as
written. Texts that show any sign of a disguise then pass through a chain of
rewriting steps: look-alike letters, digits of any script, spaces, hyphens and
compatibility forms become plain ones, invisible ones vanish, spelled digits become digits, and spelled "at" and "dot"
become ``@`` and ``.``. Every character of the rewritten text remembers which
source characters it stands for, so what is found there maps back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from proclens.llm.bpe import text_slices
from proclens.llm.tables import read_table, with_fields

KINDS = ("email", "ip", "card", "phone")

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Cyrillic, Greek and Turkish letters, each with the Latin letter that it looks like.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "α": "a", "ο": "o", "ν": "v", "ι": "i", "Α": "A", "Β": "B", "Ε": "E", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M",
    "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Χ": "X", "ı": "i", "İ": "I",
}
#: Hyphens whose compatibility form is not the plain one.
_HYPHENS = "\u058a\u1806\u2010\u2011\u2043"


def _plain_form(char: str) -> str:
    """What a character looks like in ASCII, nothing if it is invisible, or the character itself."""
    kind, digit = unicodedata.category(char), unicodedata.digit(char, None)
    if kind == "Cf" or "\ufe00" <= char <= "\ufe0f" or char == "\u034f":
        return ""
    if digit is not None:
        return str(digit)
    if kind == "Zs" or char in _HYPHENS:
        return " " if kind == "Zs" else "-"
    form = unicodedata.normalize("NFKC", char) if unicodedata.decomposition(char) else char
    form = "".join(LOOK_ALIKES.get(c, c) for c in form)
    return form if form.isascii() else char


#: No other character has an ASCII form.
_PLAIN = {c: p for c in map(chr, (*range(0x80, 0x20000), *range(0xE0000, 0xE0080))) if (p := _plain_form(c)) != c}
#: Classes list characters above U+FFFF one by one, which is slow, so all of those are looked up instead.
_ODD = re.compile("[" + "".join(c for c in _PLAIN if c <= "\uffff") + "\U00010000-\U0010ffff]")
#: Dashes group digits as hyphens do, but part words.
_DASH = re.compile(r"[\u2012-\u2015\u2212\ufe31\ufe32\ufe58](?<![^\W\d_].)(?![^\W\d_])")

DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_WORDS = rf"{_WORD}(?:[ -]{_WORD})*"
#: Single digit words occur in any prose. Three in a row spell a number; fewer do beside digits, dots and the end.
_SPELLED = re.compile(
    rf"(?=[efnostz])(?:\b{_WORD}(?:[ -]{_WORD}){{2,}}\b|\b{_WORDS}\b(?= dot | ?\.|[ -][0-9]|$)"
    rf"|(?:(?<=[0-9.])|(?<= dot )){_WORDS}\b|(?<=[0-9][ -]){_WORD}[ -]{_WORD}\b)",
    re.IGNORECASE,
)
#: One digit word after digits may as well begin the next phrase, so it only counts where nothing is found without it.
_SPELLED_LAST = re.compile(rf"(?<=[0-9][ -]){_WORD}\b", re.IGNORECASE)
_BRACKET_AT = re.compile(r"\s*[\[({<]\s*(?:at|arroba|@)\s*[\])}>]\s*", re.IGNORECASE)
_BRACKET_DOT = re.compile(r"\s*[\[({<]\s*(?:dot|punkt|punto|point|\.)\s*[\])}>]\s*", re.IGNORECASE)
#: A bare " at " counts only before a host whose dots are spelled too.
_SPACED_AT = re.compile(r"(?<=[A-Za-z0-9]) +at +(?=[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)* +dot +[A-Za-z0-9])", re.IGNORECASE)
_SPACED_DOT = re.compile(r"(?<=[A-Za-z0-9]) +dot +(?=[A-Za-z0-9])", re.IGNORECASE)
_PLUS = re.compile(r"\bplus +(?=[0-9])", re.IGNORECASE)
#: Occurs in every lower-cased text that a pattern above matches, and is quicker to look for.
_SIGN = re.compile(
    rf"{_WORD}(?:[ -](?:{_WORD}|[0-9])| ?\.|$)|(?:\.|[0-9][ -]?){_WORD}|plus +[0-9]|dot"
    r"|[\[({<]\s*(?:at|arroba|@|punkt|punto|point|\.)\s*[\])}>]"
)

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers as written: (kind, start, end) in code points, by start, then by kind as listed."""
    spans: list[Span] = []
    done = 0
    for host in _HOST.finditer(text) if "@" in text else ():
        start = host.start()
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < host.start():
            spans.append(("email", start, host.end()))
            done = host.end()
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split("."))):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
                spans.append(("card", *m.span()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(_digits(m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    """By start, then by kind as listed."""
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


class Rewritten:
    """A text after some rewriting, each character with the source range it stands for."""

    def __init__(self, text: str) -> None:
        self.text, self.starts, self.ends = text, list(range(len(text))), list(range(1, len(text) + 1))

    def rewrite(self, pattern: re.Pattern, replacement: Callable[[str], str]) -> None:
        """Replace every match; each new character stands for the whole range of the match."""
        parts, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = replacement(m[0])
            parts += [self.text[at : m.start()], new]
            starts += self.starts[at : m.start()] + [self.starts[m.start()]] * len(new)
            ends += self.ends[at : m.start()] + [self.ends[m.end() - 1]] * len(new)
            at = m.end()
        if at:
            self.text = "".join([*parts, self.text[at:]])
            self.starts, self.ends = starts + self.starts[at:], ends + self.ends[at:]

    def spans(self) -> list[Span]:
        """Identifiers in the rewritten text, as spans of the source text."""
        return [(kind, self.starts[start], self.ends[end - 1]) for kind, start, end in plain_spans(self.text)]


def _spelled_number(words: str) -> str:
    return "".join(DIGIT_WORDS[w] for w in re.split("[ -]", words.lower()))


def _apart(spans: list[Span], known: list[Span]) -> list[Span]:
    """The spans that touch no known one of their kind."""
    return [s for s in spans if not any(k == s[0] and a < s[2] and s[1] < b for k, a, b in known)]


def _look_alike(text: str) -> Rewritten | None:
    """The text in plain characters; None if it is in them already."""
    if text.isascii() or not (_ODD.search(text) or _DASH.search(text)):
        return None
    new = Rewritten(text)
    new.rewrite(_ODD, lambda c: _PLAIN.get(c, c))
    new.rewrite(_DASH, lambda _: "-")
    return new


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only show after rewriting; those that touch a plain one of their kind are left out."""
    new = _look_alike(text)
    alike = new.spans() if new else []
    if not _SIGN.search((new.text if new else text).lower()):
        return _apart(alike, plain)
    new = new or Rewritten(text)
    new.rewrite(_SPELLED, _spelled_number)
    new.rewrite(_BRACKET_AT, lambda _: "@")
    new.rewrite(_BRACKET_DOT, lambda _: ".")
    new.rewrite(_SPACED_AT, lambda _: "@")
    new.rewrite(_SPACED_DOT, lambda _: ".")
    new.rewrite(_PLUS, lambda _: "+")
    found = _apart(new.spans(), plain)
    found += _apart(alike, plain + found)
    if _SPELLED_LAST.search(new.text):
        new.rewrite(_SPELLED_LAST, _spelled_number)
        found += _apart(new.spans(), plain + found)
    return in_order(found)


def spans_to_redact(text: str) -> list[Span]:
    """All identifiers, and the whole of those that are written plainly only in part."""
    plain, new = plain_spans(text), _look_alike(text)
    whole = [s for s in new.spans() if s not in plain] if new else []
    return in_order(plain + whole + disguised_spans(text, plain))


SPANS = ArrayType(
    StructType(
        [
            StructField("kind", StringType()),
            StructField("start", IntegerType()),
            StructField("end", IntegerType()),
            StructField("disguised", BooleanType()),
        ]
    )
)
_ARROW_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "disguised": pa.bool_()})
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``: all identifiers in ``text``, by start, then by kind.

    Positions count code points, the end is exclusive, and ``disguised`` tells
    those that only show after rewriting. A null or empty text has none. An
    existing column ``spans`` is replaced.
    """
    kept = docs.drop("spans")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            rows = []
            for text in texts:
                plain = plain_spans(text)
                hidden = disguised_spans(text, plain)
                rows.append([(*s, s in hidden) for s in in_order(plain + hidden)])
            yield part.append_column("spans", pa.array(rows, _ARROW_SPANS))

    return kept.mapInArrow(find, with_fields(kept, spans=SPANS))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Put ``[email]``, ``[ip]``, ``[card]`` or ``[phone]`` in place of every identifier in ``text``.

    Overlapping identifiers become one, named for the first. Other columns and
    texts without identifiers stay as they are, null texts stay null.
    """

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            column = part.schema.get_field_index("text")
            out = []
            for text, given in zip(texts, part.column(column).is_valid().to_pylist(), strict=True):
                parts, at = [], 0
                for kind, start, end in spans_to_redact(text):
                    if start >= at:
                        parts += [text[at:start], f"[{kind}]"]
                    at = max(at, end)
                out.append("".join([*parts, text[at:]]) if given else None)
            yield part.set_column(column, part.schema.field(column).name, pa.array(out, part.schema.field(column).type))

    return docs.mapInArrow(redact, docs.schema)


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers in every document: how many of each kind, where, and a fingerprint of those written plainly."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "spans")
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    plain = F.filter("spans", lambda s: ~s["disguised"])
    return found.select(
        "doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
