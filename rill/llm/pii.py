"""Personal data in texts, found also where it is disguised.

A text is searched as it stands. Where it holds signs of a disguise, a chain of
small rewriting steps normalises it: look-alike characters become ASCII,
spelled digits become digits, and forms such as ``name (at) host (dot) org``
become an address. Each step keeps, for every character it writes, the source
characters it stands for, so what is found afterwards maps back to the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.shipping import ship

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def find(text: str) -> list[Span]:
    """Spans (kind, start, end) in a text as it stands, in code points; leftmost, not overlapping within a kind."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


# Cyrillic and Greek letters that look like the Latin ones below them.
_LOOK_ALIKES = dict(zip("абвеікмнорстухјѕԁɡАВЕІКМНОРСТУХЈЅαβεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                        "a6beikmhopctyxjsdgABEIKMHOPCTYXJSaBeiKvoptuxABEZHIKMNOPTYX", strict=True))
_WORDS = {word: str(i) for i, word in enumerate(
    ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"))}
_SPELLED = "|".join(_WORDS)
# Three spelled digits or more in a row, parted by single spaces, hyphens or "dot".
_SPELLED_RUN = re.compile(rf"\b(?:{_SPELLED})(?:(?:[ -]|\s++dot\s++)(?:{_SPELLED}))" + r"{2,}\b", re.IGNORECASE)
_SPELLED_DIGIT = re.compile(_SPELLED, re.IGNORECASE)
# Four numbers of up to three digits, each in figures or spelled digit by digit.
_OCTET = rf"(?:[0-9]{{1,3}}|(?:{_SPELLED})(?:[ -](?:{_SPELLED})){{0,2}})"
_SPELLED_IP = re.compile(rf"\b{_OCTET}(?:(?:\s++dot\s++|\.){_OCTET}){{3}}\b", re.IGNORECASE)
_IP_PART = re.compile(rf"(?P<digit>{_SPELLED})|(?P<dot>\s++dot\s++)|[ -]", re.IGNORECASE)
_BRACKET_AT = re.compile(r"[\[({<]\s*+at\s*+[\])}>]", re.IGNORECASE)
_BRACKET_DOT = re.compile(r"[\[({<]\s*+(?:dot|\.)\s*+[\])}>]", re.IGNORECASE)
# Without brackets, only a whole address with a spelled dot counts: first dot last at host dot org. Names that no host
# follows match too, so that a long chain of them is read once.
_PLAIN_ADDRESS = re.compile(
    r"(?P<name>[A-Za-z0-9._%+-]++(?:\s++dot\s++[A-Za-z0-9._%+-]++)*+)"
    r"(?:(?P<at>\s++at\s++|@)(?P<host>[A-Za-z0-9-]++(?:(?:\s++dot\s++|\.)[A-Za-z0-9-]++)++))?+", re.IGNORECASE)
# Words that stand before "at" in prose; "look at example dot com" names a site, not a person.
_BEFORE_AT = frozenset("""
    a about all also am and are arrive available be been book but buy can check click download even find for found free
    game get go has have he her here him home hosted i in is it join just laugh link listed live located look looked
    looking looks made me meet meeting more no not now off on online only open or order our out page point published
    read register shop shout sign site smile stare stay store that the them there these they this those time today us
    visit was watch we website were work working works you""".split())
_PLAIN_DOT = re.compile(r"(?<!\s)\s++dot\s++", re.IGNORECASE)
_DOTTED_DIGITS = re.compile(r"(?<![0-9])[0-9]++(?:\s++dot\s++[0-9]++){3}", re.IGNORECASE)
_SIGNS = re.compile(r"[^\x00-ɏ]|\bdot\b|[\[({<]\s*+(?:at|\.)\s*+[\])}>]|\b(?:" + _SPELLED + r")\b[ -]", re.IGNORECASE)


class Normalised:
    """A rewritten text; character i stands for the source characters from starts[i] to ends[i]."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def rewrite(self, edits: list[tuple[int, int, str]]) -> None:
        """Replaces ranges, given in order and not overlapping; every new character stands for its whole range."""
        if not edits:
            return
        text, starts, ends, at = [], [], [], 0
        for start, end, new in [*edits, (len(self.text), len(self.text), "")]:
            text += [self.text[at:start], new]
            starts.extend(self.starts[at:start])
            ends.extend(self.ends[at:start])
            if new:
                starts.extend([self.starts[start]] * len(new))
                ends.extend([self.ends[end - 1]] * len(new))
            at = end
        self.text, self.starts, self.ends = "".join(text), starts, ends

    def replace(self, pattern: re.Pattern, new: str) -> None:
        """Replaces all matches with the white space around them."""
        edits, text, done = [], self.text, 0
        for m in pattern.finditer(text):
            start, end = m.span()
            while start > done and text[start - 1].isspace():
                start -= 1
            while end < len(text) and text[end].isspace():
                end += 1
            edits.append((start, end, new))
            done = end
        self.rewrite(edits)


def _ip_edits(text: str) -> Iterator[tuple[int, int, str]]:
    """Writes IP addresses with spelled digits or dots in figures."""
    for ip in _SPELLED_IP.finditer(text):
        for m in _IP_PART.finditer(text, *ip.span()):
            yield *m.span(), _WORDS[m[0].lower()] if m["digit"] else "." if m["dot"] else ""


def _address_edits(text: str) -> Iterator[tuple[int, int, str]]:
    """Writes addresses with spelled dots as name@host."""
    for m in _PLAIN_ADDRESS.finditer(text) if _PLAIN_DOT.search(text) else ():
        if m["at"] and _PLAIN_DOT.search(m[0]) and (m["at"] == "@" or m["name"].lower() not in _BEFORE_AT):
            yield from ((*dot.span(), ".") for dot in _PLAIN_DOT.finditer(text, *m.span("name")))
            yield *m.span("at"), "@"
            yield from ((*dot.span(), ".") for dot in _PLAIN_DOT.finditer(text, *m.span("host")))


def _ascii(char: str) -> str:
    if char in _LOOK_ALIKES:
        return _LOOK_ALIKES[char]
    if unicodedata.category(char) == "Cf":  # zero-width characters
        return ""
    plain = unicodedata.normalize("NFKC", char)
    return plain if plain.isascii() and len(plain) == 1 else char


def disguised(text: str) -> list[Span]:
    """Spans found only after normalising, in places of the source text."""
    if not _SIGNS.search(text):
        return []
    norm = Normalised(text)
    norm.rewrite([(i, i + 1, _ascii(c)) for i, c in enumerate(text) if c > "ɏ" and _ascii(c) != c])
    norm.replace(_BRACKET_AT, "@")
    norm.replace(_BRACKET_DOT, ".")
    norm.rewrite(list(_ip_edits(norm.text)))
    norm.rewrite([(*d.span(), _WORDS[d[0].lower()]) for run in _SPELLED_RUN.finditer(norm.text)
                  for d in _SPELLED_DIGIT.finditer(norm.text, *run.span())])
    norm.rewrite([(*dot.span(), ".") for number in _DOTTED_DIGITS.finditer(norm.text)
                  for dot in _PLAIN_DOT.finditer(norm.text, *number.span())])
    norm.rewrite(list(_address_edits(norm.text)))
    if norm.text == text:
        return []
    return [(kind, norm.starts[start], norm.ends[end - 1]) for kind, start, end in find(norm.text)]


def spans(text: str) -> tuple[list[Span], list[Span]]:
    """What the text holds as it stands, and all spans, disguised ones included."""
    base = find(text)
    added = [s for s in disguised(text) if not any(s[1] >= b[1] and s[2] <= b[2] for b in base)]
    return base, in_order(base + added) if added else base


def redact(text: str) -> str:
    """The text with every span replaced by its kind, such as ``<email>``."""
    out, at = [], 0
    for kind, start, end in spans(text)[1]:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _join(found: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, every = [], []
        for text in batch.column(1).to_pylist():
            own, both = spans(text or "")
            base.append(own)
            every.append(_join(both))
        counts = {f"n_{kind}": pa.array([sum(s[0] == kind for s in own) for own in base], pa.int64()) for kind in KINDS}
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), **counts,
            "base_sha256": pa.array([hashlib.sha256(_join(own).encode()).hexdigest() for own in base], pa.string()),
            "spans": pa.array(every, pa.string())})


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` found in the text as it
    stands; ``base_sha256`` of those spans; and ``spans``, with disguised ones, as ``kind:start:end`` joined by commas.

    Offsets count code points; the end is exclusive. A null or empty text has no
    spans. Null and repeated ids are kept; other columns are left out.
    """
    ship(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_report, f"doc_id {rows.schema[0].dataType.simpleString()}, n_email long, n_ip long, "
                                    "n_card long, n_phone long, base_sha256 string, spans string")


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in the text replaced by its kind; null texts stay null."""
    ship(docs.sparkSession)
    at = docs.columns.index(text_col)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([t and redact(t) for t in batch.column(at).to_pylist()], pa.string())
            yield batch.set_column(at, text_col, texts)

    return docs.mapInArrow(rewrite, docs.schema)
