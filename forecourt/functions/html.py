"""Column expressions for extracting elements and attributes from raw HTML.

Each page is scanned in a single pass. Comments, scripts and other tags are consumed whole, so markup
inside them is never matched as an element. Every repeated group is possessive (``*+``), which
prevents backtracking and stack overflows in Java's regex engine on long pages.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    conv,
    decode,
    format_string,
    from_json,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from forecourt.functions.text import ColumnOrName, bind_once

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?>"[^"]*"?|'[^']*'?|[^\s>]*)"""
_CAPTURED_VALUE = r"""(?:\s*=\s*["']?)?((?<=")[^"]*|(?<=')[^']*|(?<=[=\s])\S*|)["']?"""
_ATTRIBUTE = rf"[^\s/>][^\s/=>]*(?:\s*=\s*{_VALUE})?"
_TAG_BODY = rf"(?:[^>=]+|=\s*{_VALUE})*+"
_COMMENT = r"!(?=--)(?:[^-]+|-(?!-!?>))*+"

# Elements whose content is parsed as text, even if it looks like markup.
_TEXT_ELEMENTS = ("script", "style", "textarea", "title")

# U+FFFF is reserved for internal use. Occurrences in the input are mapped to the replacement character.
_SEPARATOR = "\uffff"
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"

_ENTITY_OR_TEXT = r"[^&]+|&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*[;=]?)?"
# Spark map lookups are linear scans, so sort by code point to put ASCII entities first.
_NAMED_ENTITIES = json.dumps(
    {f"&{name}": html5[name] for name in sorted(html5, key=html5.get)}
)
# Browsers decode numeric entities 128 to 159 as Windows-1252.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def elements(html: ColumnOrName, tag_name: str, attributes: Sequence[str]) -> Column:
    """Extract the decoded ``attributes`` of each ``tag_name`` element that has any attributes, in document order.

    Missing attributes are null and valueless ones are empty. For duplicate attributes, the last value is used.
    """
    tag_pattern = (
        rf"<(?:(?i:{tag_name}){_NAME_END}({_TAG_BODY})>|{_skipped_markup_pattern()})"
    )
    start_tags = array_remove(regexp_extract_all(html, lit(tag_pattern), 1), "")
    return transform(
        start_tags, lambda start_tag: _extract_attribute_values(start_tag, attributes)
    )


def has_class(class_list: Column, classes: Sequence[str]) -> Column:
    """Check whether ``class_list`` contains any of ``classes`` as a whitespace-delimited token."""
    return class_list.rlike(rf"(?<!\S)(?:{'|'.join(map(re.escape, classes))})(?!\S)")


def extract_first_script(html: ColumnOrName, media_type: str) -> Column:
    """Extract the content of the first script of type ``media_type``, or an empty string if there is none."""
    escaped = re.escape(media_type)
    type_pattern = (
        rf"""[\s/]*(?i:type)\s*=\s*(?:"{escaped}"|'{escaped}'|{escaped}[\s>])"""
    )
    script_pattern = rf"(?i:script){_NAME_END}(?:(?!{type_pattern})[\s/]*{_ATTRIBUTE})*+{type_pattern}"
    prefix_pattern = (
        rf"(?:[^<]+|<(?!{script_pattern})(?:{_skipped_markup_pattern()})?)*+"
    )
    return regexp_extract(
        html, rf"\A{prefix_pattern}<{_TAG_BODY}>({_raw_text_pattern('script')})", 1
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities in an attribute value, leaving unknown entities unchanged."""

    def decode_token(token: Column) -> Column:
        named = try_element_at(
            from_json(lit(_NAMED_ENTITIES), "map<string,string>"), token
        )
        numeric = bind_once(_parse_entity_code_point(token), _decode_code_point)
        return coalesce(
            when(token.startswith("&#"), numeric).when(token.startswith("&"), named),
            token,
        )

    tokens = regexp_extract_all(text, lit(_ENTITY_OR_TEXT), 0)
    return when(
        text.contains("&"), array_join(transform(tokens, decode_token), "")
    ).otherwise(text)


def _extract_attribute_values(start_tag: Column, names: Sequence[str]) -> Column:
    """Extract values in ``names`` order in one pass, using a one-character prefix to mark attributes as present."""
    attribute_patterns = (
        rf"(?i:{re.escape(name)})(?![^\s/=])(?<=(.)){_CAPTURED_VALUE}" for name in names
    )
    tag_pattern = (
        rf"(?s)\A(?:[\s/]*(?:{'|'.join(attribute_patterns)}|{_ATTRIBUTE}))*+.*"
    )
    template = _SEPARATOR.join(
        f"${2 * index + 1}${2 * index + 2}" for index in range(len(names))
    )
    delimited = regexp_replace(
        replace(start_tag, lit(_SEPARATOR), lit(_REPLACEMENT)), tag_pattern, template
    )
    prefixed_values = split(bind_once(delimited, decode_entities), _SEPARATOR)
    return transform(
        prefixed_values, lambda value: when(value != "", substr(value, lit(2)))
    )


def _parse_entity_code_point(entity: Column) -> Column:
    digits = regexp_extract(entity, r"\A&#[xX]?0*+([0-9a-fA-F]{1,7});?\z", 1)
    return (
        when(entity.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )


def _decode_code_point(code: Column) -> Column:
    is_valid = (
        code.between(1, 0x10FFFF)
        & ~code.between(0xD800, 0xDFFF)
        & (code != ord(_SEPARATOR))
    )
    return (
        when(code.between(128, 159), substr(lit(_WINDOWS_1252), code - 127, lit(1)))
        .when(is_valid, decode(unhex(format_string("0000FEFF%08X", code)), "UTF-32"))
        .otherwise(_REPLACEMENT)
    )


def _raw_text_pattern(tag_name: str) -> str:
    return rf"(?:[^<]+|<(?!/(?i:{tag_name}){_NAME_END}))*+"


def _skipped_markup_pattern() -> str:
    """Build the regex for markup to skip after a ``<``: a comment, a text element or any tag.

    Self-closing text elements, such as ``<title/>`` in an inline SVG icon, have no content.
    """
    text_elements = (
        rf"(?i:{name}){_NAME_END}{_TAG_BODY}(?<!/){_raw_text_pattern(name)}"
        for name in _TEXT_ELEMENTS
    )
    return "|".join([_COMMENT, *text_elements, rf"[A-Za-z]{_TAG_BODY}"])
