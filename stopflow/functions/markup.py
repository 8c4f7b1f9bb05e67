"""Parse flat, machine-generated HTML with regular expressions.

`simplify_markup` removes anything that could interfere with tag matching; the other functions expect its output.
An element ends at its end tag, its next sibling or the end of its parent, so omitted end tags and truncated
pages are handled as they are in a browser.

The patterns use possessive quantifiers to avoid backtracking. A regex scan is still ten times slower than
`contains`, so patterns are guarded by a substring check.
"""

import html
import html.entities
import json
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.once import built_once, bind_once
from stopflow.functions.text import strip

# Patterns for the text after a `<`. Comments, raw text elements and tags with attributes are matched in a single
# pass, because whichever starts first takes precedence over any others inside it.
_ATTRIBUTES = r"""[\s/](?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>])*+"""
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_RAW_TEXT = (
    rf"(?i:(script|style)(?:{_ATTRIBUTES}|(?=>)).*?(?:</\1(?=[\s/>])[^>]*+>?|\z))"
)
_TAG_WITH_ATTRIBUTES = rf"(/?+[A-Za-z]\w*+){_ATTRIBUTES}>"
_INNER_TAG_PATTERN = r"<[A-Za-z/!?][^<>]*+(?:>|\z)"
_REST_OF_TAG = r"(?:>|[\s/][^<>]*+>)"

_THROUGH_ROW_START = f"(?>.*?<tr{_REST_OF_TAG})"
_ROW_BOUNDARY_TAGS = "tr|thead|tbody|tfoot"
_CELL_BOUNDARY_TAGS = f"td|th|{_ROW_BOUNDARY_TAGS}"

_ENTITY_OR_TEXT = r"&(?:#\d++|#[xX]\p{XDigit}++|\p{Alnum}++);?+|[^&]++|&"
_NAMED_ENTITIES = json.dumps(
    {f"&{name}": text for name, text in html.entities.html5.items()}
)
# Legacy entities need no semicolon, so text may follow them directly. The longest match takes precedence.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html.entities.html5 if not name.endswith(";")),
    key=len,
    reverse=True,
)
_LEGACY_ENTITY = rf"\A&(?:{'|'.join(_LEGACY_ENTITY_NAMES)})"

# HTML decodes numeric entities in this control code range as Windows-1252 characters.
_WINDOWS_1252_CODES = range(0x80, 0xA0)


def strip_hidden_markup(page: Column) -> Column:
    """Remove comments, scripts and styles from `page`."""
    may_have_hidden_markup = _contains_any(page, "!--", "<s", "<S")
    pattern = f"(?s)<(?:{_COMMENT}|{_RAW_TEXT})|(<{_TAG_WITH_ATTRIBUTES})"
    return F.when(
        may_have_hidden_markup, F.regexp_replace(page, pattern, "$2")
    ).otherwise(page)


def simplify_markup(page: Column) -> Column:
    """Remove comments, scripts, styles and tag attributes from `page`."""
    needs_cleanup = _contains_any(page, "=", "!--", "<s", "<S")
    # Most tags are `<td>` or `</td>`, so skip them early. Comments and scripts become `</>`, which is then removed.
    pattern = f"(?s)<(?!td>)(?!/td>)(?:{_COMMENT}|{_RAW_TEXT}|{_TAG_WITH_ATTRIBUTES})"
    return F.when(
        needs_cleanup, F.replace(F.regexp_replace(page, pattern, "<$2/>"), F.lit("</>"))
    ).otherwise(page)


def has_table(markup: Column) -> Column:
    return markup.rlike(f"(?i)<table{_REST_OF_TAG}")


def split_at_tables(markup: Column) -> Column:
    """Split a page into segments: the text before the first table, then each table's content and trailing text."""

    def split_at_end_tag(segment: Column) -> Column:
        lenient_split = F.split(segment, f"(?i)</table{_REST_OF_TAG}", 2)
        exact_split = F.split(segment, "</table>", 2)
        return bind_once(
            exact_split,
            lambda parts: F.when(F.size(parts) > 1, parts).otherwise(lenient_split),
        )

    return F.transform(F.split(markup, f"(?i)<table{_REST_OF_TAG}"), split_at_end_tag)


def tables(page_segments: Column) -> Column:
    """Return the content of each table, in document order."""
    return F.transform(
        F.slice(page_segments, 2, F.size(page_segments)), lambda segment: segment[0]
    )


def extract_headings(page_segments: Column) -> Column:
    """Return the text of each `h2`, in document order."""
    with_headings = F.filter(
        F.flatten(page_segments), lambda text: _contains_any(text, "h2", "H2")
    )
    return _contents_to_text(
        _extract_tag_contents(F.array_join(with_headings, "</h2>"), "h2", ends="h2")
    )


def extract_table_head(table: Column) -> Column:
    """Return a prefix of the table that contains its first two rows and all header cells."""

    def prefix_or_full_table(prefix: Column) -> Column:
        return F.when(
            (prefix == "") | _contains_any(_strip_prefix(prefix, table), "h", "H"),
            table,
        ).otherwise(prefix)

    return bind_once(
        F.regexp_extract(table, rf"(?is)\A{_THROUGH_ROW_START * 3}", 0),
        prefix_or_full_table,
    )


@built_once
def header_texts(table: Column) -> Column:
    """Return the text of every `th`, regardless of its row."""
    return _contents_to_text(
        _extract_tag_contents(table, "th", ends=_CELL_BOUNDARY_TAGS)
    )


def rows(table: Column) -> Column:
    """Return the content of each `tr`."""
    return _extract_tag_contents(table, "tr", ends=_ROW_BOUNDARY_TAGS)


def row_count(table: Column) -> Column:
    return F.regexp_count(table, F.lit(f"(?i)<tr{_REST_OF_TAG}")).cast("bigint")


def extract_second_row(table: Column) -> Column:
    """Return the content of the second `tr`, or null if there is none."""
    pattern = (
        rf"(?is)\A{_THROUGH_ROW_START * 2}({_until_tags_pattern(_ROW_BOUNDARY_TAGS)})"
    )
    return F.get(F.regexp_extract_all(table, F.lit(pattern), 1), 0)


@built_once
def cell_texts(row: Column) -> Column:
    """Return the text of each `td`, including empty cells."""
    return _contents_to_text(_extract_tag_contents(row, "td", ends=_CELL_BOUNDARY_TAGS))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in a single pass, so `&amp;lt;` becomes `&lt;`."""
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>")

    def decode_legacy_prefix(token: Column) -> Column:
        entity = F.regexp_extract(token, _LEGACY_ENTITY, 0)
        return F.concat(
            F.try_element_at(entity_map, entity), F.substr(token, F.length(entity) + 1)
        )

    decoded_tokens = F.transform(
        F.regexp_extract_all(text, F.lit(_ENTITY_OR_TEXT), 0),
        lambda token: F.when(~token.startswith("&"), token)
        .when(
            token.startswith("&#"),
            bind_once(_parse_code_point(token), _decode_code_point),
        )
        .otherwise(
            F.coalesce(
                F.try_element_at(entity_map, token), decode_legacy_prefix(token), token
            )
        ),
    )
    return F.array_join(decoded_tokens, "")


def _contains_any(text: Column, *substrings: str) -> Column:
    return reduce(or_, map(text.contains, substrings))


def _strip_prefix(prefix: Column, text: Column) -> Column:
    """Remove `prefix` from `text`, which must start with it. Byte offsets avoid scanning the characters."""
    return F.substr(text.cast("binary"), F.octet_length(prefix) + 1).cast("string")


def _until_tags_pattern(tags: str) -> str:
    """Build a regex that matches all text up to the next start or end tag named in `tags`."""
    return rf"[^<]*+(?:<(?!/?+(?:{tags})[\s/>])[^<]*+)*+"


def _extract_tag_contents(markup: Column, tag: str, ends: str) -> Column:
    return F.regexp_extract_all(
        markup, F.lit(f"(?i)<{tag}{_REST_OF_TAG}({_until_tags_pattern(ends)})"), 1
    )


def _contents_to_text(contents: Column) -> Column:
    """Convert element contents to plain text. Most rows need no cleanup and are skipped with one check per row."""

    def to_plain_text(content: Column) -> Column:
        return strip(decode_entities(F.regexp_replace(content, _INNER_TAG_PATTERN, "")))

    return bind_once(
        contents,
        lambda elements: F.when(
            F.array_join(elements, "").rlike(r"\A[\w.+-]*+\z"), elements
        ).otherwise(F.transform(elements, to_plain_text)),
    )


def _parse_code_point(entity: Column) -> Column:
    """Return the code point of a numeric entity, or null if the number is too long to be a character."""
    from_hex = F.conv(
        F.regexp_extract(entity, r"[xX]0*(\p{XDigit}{1,6});?\z", 1), 16, 10
    )
    return F.coalesce(from_hex, F.regexp_extract(entity, r"#(\d++)", 1)).try_cast("int")


def _decode_code_point(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    code_bytes = F.unhex(
        F.lpad(F.hex(F.when(is_valid, code).otherwise(0xFFFD)), 8, "0")
    )
    # Prepend a byte order mark (BOM) to set the endianness and prevent U+FEFF itself from being read as a BOM.
    character = F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), code_bytes), "UTF-32")
    return F.translate(
        character,
        "".join(map(chr, _WINDOWS_1252_CODES)),
        "".join(html.unescape(f"&#{code};") for code in _WINDOWS_1252_CODES),
    )
