"""Personal data spans by anchor expansion.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs,
digits, URL schemes and cue words such as "token" or "iban".  A small parser
per anchor then grows the match to its boundaries and validates it, so the work
follows the number of anchors and never restarts over the whole text.

Kinds: email, ip, card (Luhn-valid), phone, login (a URL that carries a user
name and password) and secret (an identifier that follows a cue word: a token or
key, an IBAN, an account number or a passport number).
Spans count code points, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm.common import read_table, text_or_empty

ROWS_AT_ONCE = 500
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret")
# Words that announce an identifier.
CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "api key", "iban", "account", "passport")

Span = tuple[str, int, int]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMERIC = re.compile(r"[0-9][0-9. -]*")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:\"'<>]+:[^\s/@\"'<>]+@[A-Za-z0-9.-]+")
IDENTIFIER = re.compile(r"""["']?[ \t]{0,3}[:=#]?[ \t]{0,3}["']?([A-Za-z0-9+/_-]{12,})""")
# What may stand between a cue and its number, as in "account no.: 1" or "passport number is 1".
BEFORE_NUMBER = re.compile(r"""(?:[ \t_-]{0,3}(?:number|num|nr|no)\b\.?)?(?:[ \t]{1,3}is\b)?["']?[ \t]{0,3}[:=#]?[ \t]{0,3}["']?""", re.I)
IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ \u00a0-]?[A-Za-z0-9]){11,30}")
IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 "
    "LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 "
    "QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20").split()}
# 6 to 17 digits, also in groups, but no date and no amount with decimals.
ACCOUNT = re.compile(r"(?!(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-]))[0-9](?:[ -]?[0-9]){5,16}(?![A-Za-z0-9]|[.,][0-9])")
# Up to two letters and a number, two numbers, or 7 to 9 mixed characters with at least two digits.
PASSPORT = re.compile(r"(?:[A-Z]{1,2} ?[0-9]{6,8}[A-Z]?|[0-9]{2} ?[0-9]{2} ?[0-9]{6}|[0-9]{2} [0-9]{7}"
                      r"|(?=[A-Za-z]*[0-9][A-Za-z]*[0-9])[A-Za-z0-9]{7,9})(?![A-Za-z0-9])")
MAIL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _iban_end(text: str, at: int) -> int:
    """Where the IBAN that starts at ``at`` ends, or ``at`` if there is none."""
    match = IBAN.match(text, at)
    if match:
        ends = [i for i in range(at + 1, match.end() + 1) if text[i - 1] not in " \u00a0-"]
        letters = "".join(text[i - 1] for i in ends).upper()
        known = IBAN_LENGTHS.get(letters[:2])
        for n in [known] if known else range(len(ends), 14, -1):
            whole = n <= len(ends) and not re.match("[A-Za-z0-9]", text[ends[n - 1]:ends[n - 1] + 1])
            if whole and int("".join(str(int(c, 36)) for c in letters[4:n] + letters[:4])) % 97 == 1:
                return ends[n - 1]
    return at


def _identifier(text: str, at: int, cue: str) -> tuple[int, int] | None:
    """The identifier after a cue that ends at ``at``: the longest that the cue's own form or the general one gives."""
    found = []
    general = IDENTIFIER.match(text, at)
    if general and any("0" <= c <= "9" for c in general[1]):
        found.append(general.span(1))
    if cue in ("iban", "account", "passport"):
        start = BEFORE_NUMBER.match(text, at).end()
        end = _iban_end(text, start) if cue != "passport" else start
        own = {"account": ACCOUNT, "passport": PASSPORT}.get(cue)
        match = own.match(text, start) if own and end == start else None
        end = match.end() if match else end
        if end > start:
            found.append((start, end))
    return max(found, key=lambda span: span[1] - span[0], default=None)


class AnchorFinder:
    """Finds personal data in one text at a time."""

    def __init__(self):
        self.anchors = ahocorasick.Automaton()
        for sign in ("@", "+", "://", *"0123456789"):
            self.anchors.add_word(sign, sign if not sign.isdigit() else "0")
        for cue in CUES:
            for form in {cue, cue.upper(), cue.capitalize()}:
                self.anchors.add_word(form, cue)
        self.anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """All spans by start, then by kind in the order of KINDS."""
        found: list[Span] = []
        mail_end = phone_end = numeric_end = 0
        for at, anchor in self.anchors.iter(text):
            if anchor == "0":
                if at >= numeric_end:
                    region = NUMERIC.match(text, at)
                    numeric_end = region.end()
                    found += self._numbers(text, at, numeric_end)
            elif anchor == "@":
                start = at
                while start > mail_end and text[start - 1] in MAIL_CHARACTERS:
                    start -= 1
                domain = DOMAIN.match(text, at + 1) if start < at else None
                if domain:
                    mail_end = domain.end()
                    found.append(("email", start, mail_end))
            elif anchor == "+":
                match = PHONE.match(text, at) if at >= phone_end else None
                if match:
                    phone_end = match.end()
                    if 10 <= len(_digits(match[0])) <= 15:
                        found.append(("phone", at, phone_end))
            elif anchor == "://":
                match = LOGIN.match(text, at + 1)
                if match:
                    found.append(("login", at + 1, match.end()))
            else:
                span = _identifier(text, at + 1, anchor)
                if span:
                    found.append(("secret", *span))
        return sorted(set(found), key=lambda span: (span[1], KINDS.index(span[0]), span[2]))

    @staticmethod
    def _numbers(text: str, start: int, end: int) -> Iterator[Span]:
        """Addresses and cards inside one run of digits, dots, blanks and hyphens."""
        for match in ADDRESS.finditer(text, start, end):
            if _is_address(match[0]):
                yield "ip", match.start(), match.end()
        for match in CARD.finditer(text, start, end):
            digits = _digits(match[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                yield "card", match.start(), match.end()


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span, overlapping ones taken together, replaced by its kind."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``pii_spans`` (array of kind, start, end) and ``pii_redacted`` (text).

    Null texts become empty ones and have no spans.  Every input row gives one
    output row with all its other columns unchanged, repeated rows included.
    """
    rows = documents.withColumns({"text": text_or_empty(), "pii_redacted": F.lit(None).cast("string"),
                                  "pii_spans": F.lit(None).cast("array<struct<kind:string,start:int,end:int>>")})
    at_text, at_redacted, at_spans = map(rows.columns.index, ("text", "pii_redacted", "pii_spans"))
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = AnchorFinder()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = part.column(at_text).to_pylist()
                spans = [finder.spans(text) for text in texts]
                columns = list(part.columns)
                # Only changed texts travel back a second time.
                columns[at_redacted] = pa.array([redact(t, s) if s else None for t, s in zip(texts, spans)], pa.string())
                columns[at_spans] = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in one] for one in spans], span_type)
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    return rows.mapInArrow(scan, rows.schema).withColumn("pii_redacted", F.coalesce("pii_redacted", "text"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per kind, a digest of the base spans and all spans, for every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    joined = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    base = "filter(pii_spans, s -> s.kind in ({}))".format(", ".join(f"'{k}'" for k in BASE_KINDS))
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(pii_spans, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}")
                    for k in BASE_KINDS),
        F.expr(f"sha2({joined.format(base)}, 256)").alias("base_sha256"),
        F.expr(joined.format("pii_spans")).alias("spans"))
