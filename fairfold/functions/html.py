"""Expressions that make an exported HTML report static by removing head scripts and extracting embedded figures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the supported markup, in Java regex syntax.
HEAD_END = "</head>"
SCRIPT_BLOCK_PATTERN = r"(?isU)<script\b[^>]*+>.*?</script>"
FIGURE_TAG_PATTERN = r'(?iU)<img\b([^>]*?)(?<!\s)\s++src="data:image/(png|jpeg|jpg|webp);base64,([^"]++)"([^>]*+)>'
ALT_ATTRIBUTE_PATTERN = r"""(?iU)(?<!\s)\s++alt\s*=\s*("[^"]*"|'[^']*')"""
STYLE_IMAGE_PATTERN = (
    r"(?iU)url\(\s*data:image/(png|jpeg|jpg|webp|svg\+xml);base64,[A-Za-z0-9+/=]++\s*\)"
)
BASE64_PATTERN = r"\A[A-Za-z0-9+/]++={0,2}\z"
BEFORE_SOURCE = 1
IMAGE_KIND = 2
IMAGE_DATA = 3
AFTER_SOURCE = 4

# Characters to escape in attribute values. The ampersand must come first to avoid double escaping.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def extract_head(html: Column) -> Column:
    """Return the text before the first lowercase ``</head>``, or null if there is none."""
    return F.when(html.contains(HEAD_END), F.substring_index(html, HEAD_END, 1))


def count_head_scripts(html: Column) -> Column:
    """Count the closed script blocks in the head."""
    return F.regexp_count(extract_head(html), F.lit(SCRIPT_BLOCK_PATTERN))


def remove_head_scripts(html: Column) -> Column:
    """Remove closed script blocks from the head. Return null if the page has no head."""
    after_head = F.substr(html, F.instr(html, HEAD_END))
    return F.concat(
        F.regexp_replace(extract_head(html), SCRIPT_BLOCK_PATTERN, ""), after_head
    )


def extract_embedded_figures(html: Column, alt_texts: Column) -> Column:
    """Extract figures in order as ``(figure_no, asset_path, alt, payload)``. Invalid base64 gives a null payload."""

    def build_figure(match: Column, index: Column) -> Column:
        number = F.format_string("%02d", index + 1)
        extension = F.regexp_replace(F.lower(match["kind"]), "jpeg", "jpg")
        is_decodable = match["data"].rlike(BASE64_PATTERN) & (
            F.octet_length(match["data"]) % 4 == 0
        )
        return F.struct(
            (index + 1).alias("figure_no"),
            F.format_string("assets/figure-%s.%s", number, extension).alias(
                "asset_path"
            ),
            F.coalesce(
                F.get(alt_texts, index), F.format_string("Figure %s", number)
            ).alias("alt"),
            F.when(is_decodable, F.unbase64(match["data"])).alias("payload"),
        )

    return F.transform(
        _extract_figure_groups(html, kind=IMAGE_KIND, data=IMAGE_DATA), build_figure
    )


def link_embedded_figures(html: Column, figures: Column) -> Column:
    """Set each figure's ``src`` and ``alt`` from :func:`extract_embedded_figures`, and remove embedded CSS images."""

    def build_img_tag(match: Column, figure: Column) -> Column:
        before, after = (
            F.array_join(F.split(match[side], ALT_ATTRIBUTE_PATTERN, 2), "")
            for side in ("before", "after")
        )
        return F.format_string(
            '<img%s alt="%s" src="%s"%s>',
            before,
            _escape_html(figure["alt"]),
            figure["asset_path"],
            after,
        )

    tags = F.zip_with(
        _extract_figure_groups(html, before=BEFORE_SOURCE, after=AFTER_SOURCE),
        figures,
        build_img_tag,
    )
    parts = F.zip_with(
        F.split(html, FIGURE_TAG_PATTERN),
        tags,
        lambda text, next_tag: F.concat_ws("", text, next_tag),
    )
    return F.regexp_replace(F.array_join(parts, ""), STYLE_IMAGE_PATTERN, "none")


def _extract_figure_groups(html: Column, **groups: int) -> Column:
    return F.arrays_zip(
        *(
            F.regexp_extract_all(html, F.lit(FIGURE_TAG_PATTERN), group).alias(name)
            for name, group in groups.items()
        )
    )


def _escape_html(text: Column) -> Column:
    for character, entity in HTML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
