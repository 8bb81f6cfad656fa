"""Column expressions shared by the operators.  All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as Python's bytes.isspace() sees it: space, \t, \n, \x0b, \x0c, \r.
_ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"
# Strict base64: the standard alphabet, '=' only as final padding, length a multiple of 4.
_STRICT_BASE64 = "^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
_INTEGER_TEXT = "^[+-]?[0-9]+$"


def col_(c: str | Column) -> Column:
    """A column from its name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def ref_entity(ref: str | Column) -> Column:
    """Entity part of an ``entity,id`` reference: the text before the first comma."""
    ref = col_(ref)
    return F.when(F.instr(ref, ",") > 0, F.substring_index(ref, ",", 1)).otherwise(ref)


def ref_id(ref: str | Column) -> Column:
    """Integer id of an ``entity,id`` reference; NULL when empty or not an integer."""
    ref = col_(ref)
    comma = F.instr(ref, ",")
    text = F.trim(F.substring(ref, comma + 1, 1 << 30))
    return F.when((comma > 0) & text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def encode_ref(entity: str | Column, row_id: str | Column) -> Column:
    """The text ``entity,id``; NULL when either part is NULL."""
    return F.concat(col_(entity), F.lit(","), col_(row_id).cast("string"))


def strict_base64_payload(content: str | Column) -> Column:
    """Bytes of a binary value that may hold base64 text.

    Empty or NULL content gives NULL.  Otherwise ASCII white space is removed
    and strict base64 is tried; success gives the decoded bytes (NULL when
    empty), failure the original content unchanged.
    """
    content = col_(content)
    # ISO-8859-1 maps every byte to one character, so raw bytes survive the regex test.
    text = F.regexp_replace(F.decode(content, "ISO-8859-1"), _ASCII_SPACE, "")
    decoded = F.try_to_binary(text, F.lit("base64"))
    payload = F.when(text.rlike(_STRICT_BASE64), decoded).otherwise(content)
    return F.when(content.isNull() | (F.length(content) == 0), F.lit(None).cast("binary")).otherwise(
        F.when(F.length(payload) == 0, F.lit(None).cast("binary")).otherwise(payload)
    )


def sha1_hex(payload: str | Column) -> Column:
    """Lowercase SHA-1 hex of binary bytes; NULL for NULL."""
    return F.sha1(col_(payload))


def translations(text: str | Column, lang: str = "en_US") -> Column:
    """A map of texts by language from its JSON object; any other text is the one of ``lang``, NULL stays NULL."""
    text = col_(text)
    found = F.when(F.ltrim(text).startswith("{"), F.from_json(text, "map<string,string>"))
    return F.when(text.isNotNull(), F.coalesce(found, F.create_map(F.lit(lang), text)))


def pick_translation(name_map: str | Column, lang: str = "en_US", default: str | None = None) -> Column:
    """The preferred language's text, else the first key's text, else ``default``.

    The preferred text wins whenever its key exists, even when empty.  "First"
    orders keys by byte length, then bytewise, like a JSON object store does.
    """
    m = col_(name_map)
    first = F.sort_array(
        F.transform(F.map_entries(m), lambda e: F.struct(F.octet_length(e["key"]).alias("n"), e["key"].alias("k"), e["value"].alias("v")))
    )
    chosen = F.when(F.map_contains_key(m, F.lit(lang)), F.element_at(m, F.lit(lang))).when(
        F.size(m) > 0, F.element_at(first, 1)["v"]
    )
    return chosen if default is None else F.when(m.isNull() | (F.size(m) == 0), F.lit(default)).otherwise(chosen)


def sorted_entries(name_map: str | Column) -> Column:
    """Map entries sorted by key: a comparable, groupable form of a map."""
    return F.array_sort(F.map_entries(col_(name_map)))


def null_as_false(c: str | Column) -> Column:
    """A boolean where NULL reads as false."""
    return F.coalesce(col_(c), F.lit(False))
