"""JSON list fields: strict validation and typed elements.

A list field is text holding a JSON array of flat objects. A field is *good*
when it is NULL or strict JSON whose top value is an array of which every
element is an object; anything else is *bad*, contributes no elements and is
reported to quarantine.

The field is parsed once with the JVM JSON reader. Wrapping it as the value
of an object (``{"v": <text>}``) makes the reader reject a bare object and
most trailing text, which it would otherwise accept at the top level; the
text wrapped as ``[<text>]`` must also tokenize as exactly one value, which
rejects the remaining trailing text and malformed values the struct reader
copies without checking. Single quotes, NaN, unquoted names and raw control
characters are all refused.
Element fields are read as text and typed afterwards, so ``"id": "4521"``
and ``"id": 4521`` give the same id and extra keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}

# Keys read from the elements of each list field.
ELEMENT_FIELDS = {
    "genres": ["id", "name"],
    "keywords": ["id", "name"],
    "production_companies": ["id", "name"],
    "production_countries": ["iso_3166_1", "name"],
    "spoken_languages": ["iso_639_1", "name"],
    "cast": ["id", "name", "gender", "character"],
    "crew": ["id", "name", "gender", "department", "job"],
}

_INTEGER_TEXT = r"^-?[0-9]+\z"
# A quoted id or gender that begins with a minus is text and no number; bare ones are JSON integers.
_QUOTED_MINUS = r'("(?:id|gender)"\s*:\s*")-'


def element_schema(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def parse_list(text: Column, fields: list[str]) -> Column:
    """Parse a list field into ``array<struct<fields as string>>``.

    NULL for NULL input and for every bad field; use :func:`is_bad_list` on
    the same text to tell the two apart.
    """
    wrapped_schema = T.StructType([T.StructField("v", T.ArrayType(element_schema(fields)))])
    marked = F.when(text.contains('"-'), F.regexp_replace(text, _QUOTED_MINUS, "$1 -")).otherwise(text)
    wrapped = F.concat(F.lit('{"v":'), marked, F.lit("}"))
    # Only texts with blanks around the brackets are searched for them.
    shaped = (text.startswith("[") | text.rlike(r"^\s*\[")) & (text.endswith("]") | text.rlike(r"\]\s*$"))
    # The text wrapped as "[<text>]" must tokenize as exactly one value. The array reader
    # checks every value, including those the struct reader copies as text (malformed
    # escapes, broken nested values), and any text after the array (a "}" or "," that the
    # object wrapper would accept) breaks it.
    tokenized = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == F.lit(1)
    parsed = F.from_json(F.when(shaped & tokenized, wrapped), wrapped_schema, STRICT_JSON_OPTIONS).getField("v")
    # As the only entry of an array, the result has a name: it is checked and returned, but the text is parsed once.
    return F.get(F.filter(F.array(parsed), lambda p: ~F.exists(p, lambda e: e.isNull())), F.lit(0))


def is_bad_list(text: Column, parsed: Column) -> Column:
    """True when the text is present but did not parse as a list of objects."""
    return text.isNotNull() & parsed.isNull()


def json_integer(c: Column, type_name: str = "long") -> Column:
    """An element value that is a JSON integer or a string of digits, else NULL."""
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast(type_name))
