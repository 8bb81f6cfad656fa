"""Personal values replaced by others of the same format, the same one everywhere."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from snapshift.llm.common import read

#: Session setting that holds the key of the pseudonyms.
KEY_CONF = "spark.snapshift.pseudonymKey"

LETTERS = "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

#: Card numbers as they are printed: unbroken, or in the issuers' groups.
PRINTED_CARD = r"(?:\d{13,19}|\d{4}(?: \d{4}){3}(?: \d{1,3})?|\d{4}(?:-\d{4}){3}(?:-\d{1,3})?|\d{4} \d{6} \d{4,5}|\d{4}-\d{6}-\d{4,5})(?!\d)"
#: What begins another value, so that a phone number before it has ended.
_OTHER = rf"(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?!\d)|\d{{4}}-\d{{2}}-\d{{2}}|\d{{1,2}}\.\d{{1,2}}\.\d{{4}}|\d{{1,2}}/\d{{1,2}}/\d{{4}}|\d{{3}}-\d{{2,3}}-\d{{4}}|{PRINTED_CARD}"

#: kind and pattern; at equal starts the first one with a valid value wins.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}\.\d{1,2}\.\d{4}|\d{1,2}/\d{1,2}/\d{4})(?![\d/-]|\.\d)",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
    rf"|\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:(?: (?!{_OTHER})|[.-]?)\d{{2,4}}){{2,4}}"
    r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?![\d-])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}
_ANY = re.compile("|".join(PATTERNS.values()), re.ASCII)
_KINDS = {kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()}
_CARD = re.compile(PRINTED_CARD, re.ASCII)
_WORD = re.compile(r"\w+|.", re.ASCII | re.DOTALL)
_HINT = re.compile(r"[@0-9]")


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed permutation of 0 .. ``size`` - 1; ``back`` inverts it.

    A balanced Feistel network permutes the next larger power of four.
    A result outside the range is permuted again until it lies inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    rounds = range(8)

    def mixed(turn: int, part: int) -> int:
        content = f"{tweak}:{size}:{turn}:{part}".encode()
        out = b"".join(hashlib.blake2b(content, key=key, salt=bytes([i])).digest() for i in range(half // 512 + 1))
        return int.from_bytes(out, "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in reversed(rounds) if back else rounds:
            if back:
                left, right = right ^ mixed(turn, left), left
            else:
                left, right = right, left ^ mixed(turn, right)
        value = left << half | right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_check(country: str, account: str) -> str:
    """The two check digits of an account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _characters(text: str, permuted: Callable[[int, int], int]) -> str:
    """``text`` with its letters and digits permuted together; case and all other characters stay."""
    sets = [("0123456789" if c in "0123456789" else LETTERS) if c.lower() in LETTERS or c in "0123456789" else "" for c in text]
    number, size = 0, 1
    for c, of in zip(text, sets, strict=True):
        if of:
            number, size = number * len(of) + of.index(c.lower()), size * len(of)
    number = permuted(number, size) if size > 1 else 0
    out = []
    for c, of in zip(reversed(text), reversed(sets), strict=True):
        if of:
            number, at = divmod(number, len(of))
            c = of[at].upper() if c.isupper() else of[at]
        out.append(c)
    return "".join(reversed(out))


def _refilled(pattern: str, content: str) -> str:
    """``pattern`` with its letters and digits replaced one by one by those of ``content``."""
    rest = iter(content)
    return "".join(next(rest) if c.isalnum() else c for c in pattern)


def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of a value, or None if the value isn't valid; ``back`` recovers the value.

    Cards keep their length and spacing and pass the checksum, as do account numbers, which
    also keep their country.  Dates stay between 1900 and 2099,
    addresses stay addresses, a phone number keeps its country code, and the
    mail domain's last two names stay.
    """

    def permuted(number: int, size: int) -> int:
        return permute(number, size, key, kind, back)

    if kind == "email":
        name, _, domain = value.rpartition("@")
        host, dot, rest = domain.partition(".")
        if "." not in rest:
            return f"{_characters(name, permuted)}@{domain}"
        changed = _characters(f"{name}@{host}", permuted)
        return changed + dot + rest
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in value.split(".")):
            return None
        return ".".join(map(str, permuted(int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big")))
    if kind == "date":
        form = "%Y-%m-%d" if value[4:5] == "-" else "%d.%m.%Y" if "." in value else "%m/%d/%Y"
        try:
            day = dt.datetime.strptime(value, form).date().toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        return dt.date.fromordinal(FIRST_DAY + permuted(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1)).strftime(form)
    if kind == "card":
        digits = re.sub("[ -]", "", value)
        if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        body = f"{permuted(int(digits[:-1]), 10 ** (len(digits) - 1)):0{len(digits) - 1}d}"
        return _refilled(value, body + luhn_digit(body))
    if kind == "iban":
        plain = value.replace(" ", "")
        country, check, account = plain[:2], plain[2:4], plain[4:]
        if iban_check(country, account) != check:
            return None
        account = _characters(account, permuted)
        return _refilled(value, country + iban_check(country, account) + account)
    if kind == "phone" and value[0] == "+":
        code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d", value)[0]
        return code + _characters(value[len(code) :], permuted)
    return _characters(value, permuted)


def _values_at(kind: str, text: str, start: int) -> Iterator[str]:
    """What may be a value of ``kind`` at ``start``, longest first.

    The groups of a card or account number may go on in the next number, so each group may be the last.
    Next to other digits a card must be grouped as cards are printed: among
    all parts of a long row of numbers, some pass the checksum by chance.
    """
    found = _KINDS[kind].match(text, start)
    if not found:
        return
    ends = [found.end()]
    if kind in ("card", "iban"):
        ends += [start + i for i in range(len(found[0]) - 1, 0, -1) if found[0][i] in " -"]
    for end in ends:
        value = text[start:end]
        if kind == "card" and not _CARD.fullmatch(value):
            if re.search(r"[0-9][ -]?$", text[max(0, start - 2) : start]) or re.match(r"[ -]?[0-9]", text[end : end + 2]):
                continue
        if end == found.end() or _KINDS[kind].fullmatch(value):
            yield value


def replace_personal(text: str, key: bytes) -> tuple[str, list[str]]:
    """``text`` with every valid personal value replaced, and the kinds found, in order."""
    kinds: list[str] = []
    if not _HINT.search(text):
        return text, kinds
    out, done, at = [], 0, 0
    while found := _ANY.search(text, at):
        start = found.start()
        # what one kind's check rejects may still be a value of a later kind, or hold one further on
        at = _WORD.match(text, start).end()
        for kind, value in ((kind, value) for kind in PATTERNS for value in _values_at(kind, text, start)):
            new = pseudonym(kind, value, key)
            if new is not None:
                kinds.append(kind)
                out += [text[done:start], new]
                done = at = start + len(value)
                break
    return "".join([*out, text[done:]]), kinds


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", batch: int = 512) -> DataFrame:
    """``docs`` with personal values in ``text_col`` replaced, and a column ``personal`` of their kinds.

    Equal values get equal pseudonyms in all documents, so they stay linked;
    whoever has the key can go back.  Texts without such values are
    unchanged, null stays null with no kinds, and repeated rows stay repeated.  An earlier column
    ``personal`` is replaced.
    """
    docs = docs.drop("personal")
    secret = hashlib.sha256(key.encode()).digest()

    def replaced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), batch):
                part = frame.iloc[start : start + batch]
                done = [(None, []) if t is None else replace_personal(t, secret) for t in part[text_col]]
                yield part.assign(**{text_col: [t for t, _ in done], "personal": [k for _, k in done]})

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInPandas(replaced, f"{columns}, personal array<string>")


def pseudonymise_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's text with personal values replaced, and how many there were.

    The key comes from the session's settings; without one, a random key is drawn, so that values
    stay linked within the run only.
    """
    docs = read(spark, table_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)).selectExpr("doc_id", "text", "personal", "size(personal) AS n_personal")
