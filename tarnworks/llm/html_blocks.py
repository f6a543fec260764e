"""Parse possibly malformed HTML into text blocks, with layout metadata derived from the markup."""

import html
import re
import zlib
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# HTML elements grouped by their effect on text: void elements, layout containers and block-level elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article aside div footer form main nav section".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote body br caption center dd details dialog dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 header hr li menu ol p pre summary table td th tr ul".split()
)
_CLOSED_BY_SIBLING = {"li": "li", "dd": "dd", "dt": "dd", "td": "td", "th": "td"}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo "
    "related replies share sidebar social sponsor sponsored subscribe".split()
)
# Names such as "has-sidebar" or "tag-social" describe the content and do not indicate boilerplate.
_MODIFIER_NAMES = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

FURNITURE, UNDECLARED, IN_MAIN, IN_ARTICLE = range(-1, 3)

LAYOUT_DTYPE = np.dtype(
    [
        ("slot", "<u4"),
        ("box", "<u4"),
        ("depth", "<i4"),
        ("shared_depth", "<i4"),
        ("declared", "i1"),
        ("title", "?"),
    ]
)


class DomContext(NamedTuple):
    """The position of a text node in the DOM.

    ``slot`` and ``box`` are hashes of the paths to its block element and its layout container, and ``depth`` is
    the number of enclosing containers.
    """

    block: str = ""
    slot: int = 0
    box: int = 0
    depth: int = 0
    declared: int = UNDECLARED
    furniture: bool = False
    form: bool = False
    link: bool = False


class Block(NamedTuple):
    """A block of text and its DOM context.

    ``furniture`` is true if the markup identifies the block as boilerplate, such as a menu, advert or comment.
    ``shared_depth`` is the number of containers that enclose both this block and the previous one.
    """

    text: str
    place: DomContext
    furniture: bool
    shared_depth: int


@lru_cache(maxsize=1024)
def _enter_element(outer: DomContext, tag: str, attribute_text: str) -> DomContext:
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    raw_names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split()
    split_names = (re.findall("[a-z]+", name) for name in raw_names)
    names = {
        part
        for parts in split_names
        if _MODIFIER_NAMES.isdisjoint(parts)
        for part in parts
    }
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")

    declared_region = UNDECLARED
    if tag == "article" or attributes.get("itemprop") == "articlebody":
        declared_region = IN_ARTICLE
    elif "main" in (tag, attributes.get("role")):
        declared_region = IN_MAIN
    is_site_header = (
        outer.declared == UNDECLARED
        and "header" in {tag, *names}
        and names.isdisjoint(("entry", "post"))
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or is_site_header
        or not _BOILERPLATE_NAMES.isdisjoint(names)
    )
    path_segment = re.sub(
        r"\d+", "", f"{tag}.{attributes.get('class', '')}#{attributes.get('id', '')}"
    )
    path_hash = (
        zlib.crc32(path_segment.encode(), outer.slot)
        if tag in _BLOCK_TAGS
        else outer.slot
    )
    return DomContext(
        block=tag if tag in _BLOCK_TAGS else outer.block,
        slot=path_hash,
        box=path_hash if tag in _CONTAINER_TAGS else outer.box,
        depth=outer.depth + (tag in _CONTAINER_TAGS),
        declared=max(declared_region, outer.declared),
        furniture=outer.furniture
        or (is_boilerplate and tag not in ("html", "body", "main")),
        # Some sites wrap the whole page in a form.
        form=(outer.form or tag == "form") and declared_region == UNDECLARED,
        link=outer.link or (tag == "a" and "href" in attributes),
    )


class _PageParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [("", DomContext())]
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, DomContext]] = []
        self._shared_depth = 0

    def text(self, text: str) -> None:
        if self._pieces or not text.isspace():
            self._pieces.append((html.unescape(text), self._stack[-1][1]))

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            block_tag = self._stack[-1][1].block
            if (block_tag == "p" and tag != "br") or _CLOSED_BY_SIBLING.get(
                block_tag, ""
            ) == _CLOSED_BY_SIBLING.get(tag):
                self.end(block_tag)
        if (
            tag not in _VOID_TAGS
            and not attribute_text.endswith(('"/', "'/", " /"))
            and attribute_text != "/"
        ):
            self._stack.append(
                (tag, _enter_element(self._stack[-1][1], tag, attribute_text))
            )
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_open_count = self._open[tag] - 1
        while self._open[tag] > target_open_count >= 0:
            self._open[self._stack.pop()[0]] -= 1
        self._shared_depth = min(self._shared_depth, self._stack[-1][1].depth)

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        content = [
            (text, context)
            for text, context in fragments
            if not (context.furniture or context.form)
        ]
        text = " ".join("".join([text for text, _ in content or fragments]).split())
        if text:
            context = (content or fragments)[0][1]
            is_link_only = context.declared != IN_ARTICLE and not any(
                _has_non_link_text(*fragment) for fragment in content
            )
            self.blocks.append(
                Block(text, context, not content or is_link_only, self._shared_depth)
            )
            self._shared_depth = context.depth


def _has_non_link_text(text: str, context: DomContext) -> bool:
    return not context.link and bool(text.strip(" \t\r\n|·•/»›"))


def parse_blocks(page: str) -> list[Block]:
    """Parse a page into blocks in document order, decoding character references and collapsing whitespace."""
    parser, offset = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > offset:
            parser.text(page[offset : match.start()])
        offset = match.end()
        _, closing_slash, tag, attribute_text = match.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attribute_text)
    parser.text(page[offset:])
    parser.end_block()
    return parser.blocks


def pack_page(page: str) -> bytes:
    """Parse a page and serialize its blocks to compressed bytes, to avoid reparsing and reduce shuffle size."""
    blocks = parse_blocks(page)
    layout = [
        (
            context.slot,
            context.box,
            context.depth,
            shared_depth,
            FURNITURE if is_boilerplate else context.declared,
            context.block == "h1",
        )
        for _, context, is_boilerplate, shared_depth in blocks
    ]
    texts = "".join(f"{block.text}\t" for block in blocks)
    return zlib.compress(
        f"{texts}\n".encode() + np.array(layout, LAYOUT_DTYPE).tobytes()
    )


def unpack_page(packed: bytes) -> tuple[list[str], np.ndarray]:
    """Deserialize a packed page into its block texts and one ``LAYOUT_DTYPE`` record per block."""
    texts, _, layout = zlib.decompress(packed).partition(b"\n")
    return texts.decode().split("\t")[:-1], np.frombuffer(layout, LAYOUT_DTYPE)
