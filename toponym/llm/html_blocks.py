"""Text blocks of an HTML page with the containers around them."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>|<[!?/a-zA-Z][^<>]*+\Z", re.S
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"']+))?""", re.I)

# Elements inside a line of text; every other element begins and ends a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br"
    " math mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder munderover mstyle mpadded semantics".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
_RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes annotation annotation-xml".split())
# Elements that never belong to an article.
_OUTSIDE = frozenset("nav footer aside form head button select dialog template menu svg canvas object audio video map datalist fieldset".split())
# Words in a class, id or role that mark menus, headers, footers, sidebars, notices, adverts, forms and reader comments.
_OUTSIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|adv|advert\w*|adsense|adbox|banner|sponsor\w*|promo\w*|cookie\w*|consent|gdpr|notice|alert|comments?|commentlist|disqus|respond|repl(?:y|ies)"
    r"|sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|topbar|footer|foot|bottom|colophon|contentinfo|complementary|related|recommend\w*|recirc|share|sharing|social"
    r"|newsletter|subscribe|signup|login|search|popup|modal|overlay|widget|toolbar|pagination|pager|skip|hidden|legal|copyright)(?=$|[\s_-])"
)
# Class names that tell about a page's layout or state, not about what the element is.
_STATES = re.compile(r"(?<!\S)(?:(?:no|has|with|without|hide|show|is|layout|page|single)-\S+|\S+-(?:open|opened|closed|enabled|disabled|active|inactive|left|right|none))(?!\S)")
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|respond|repl(?:y|ies))(?=$|[\s_-])")
# An element with this share of the page's text is no menu or notice, whatever its class says.
_MOST = 0.8
_ARTICLE_PATH = re.compile(r"/(?:article|main)(?=$|[/.])|[.-](?:article|content|entry|post|story)(?=$|[/.-])")
_ARTICLE = frozenset("html body main article".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that an element of the same kind ends.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_KEEPS_P = _INLINE | {"html", "body"}


@dataclass(slots=True)
class Node:
    """An element that holds blocks: its generalised path and the element around it.

    ``outside``: it or one around it is surely not part of an article; ``doubtful``:
    its own class, id or role says so.
    """

    tag: str
    path: str
    parent: Node | None
    outside: bool = False
    header: bool = False
    doubtful: bool = False
    depth: int = 0
    score: float = 0.0


@dataclass(slots=True)
class Block:
    """Raw text pieces of one block, its element, and how many characters are link text."""

    node: Node
    pieces: list[str] = field(default_factory=list)
    linked: int = 0


def _open(tag: str, attributes: str, parent: Node) -> Node:
    kinds, outside, doubtful = "", tag in _OUTSIDE, False
    if attributes and "=" in attributes or "hidden" in attributes:
        found = {k.lower(): v.strip("\"'").lower() for k, v in _NAMES.findall(attributes)}
        kinds = found.get("class", "")
        if tag not in _ARTICLE:
            names = f"{_STATES.sub('', kinds)} {found.get('id', '')} {found.get('role', '')}"
            doubtful = bool(_OUTSIDE_WORDS.search(names))
            outside = outside or bool(_COMMENTS.search(names))
        outside = outside or "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")
    # Numbers in class names differ from page to page.
    general = ".".join(sorted({re.sub(r"\d+", "", k) for k in kinds.split()} - {""}))
    header = parent.header
    if tag == "header" or (doubtful and "header" in kinds and tag not in _OUTSIDE):
        # The head of an article holds its heading; that of a page does not.
        header = bool(_ARTICLE_PATH.search(parent.path))
        outside, doubtful = outside or (tag == "header" and not header), tag != "header" and not header
    return Node(tag, f"{parent.path}/{tag}.{general}" if general else f"{parent.path}/{tag}", parent, outside or parent.outside, header, doubtful, parent.depth + 1)


def nodes_around(blocks: list[Block]) -> list[Node]:
    """All elements that hold blocks, inner ones before those around them."""
    found: dict[int, Node] = {}
    for block in blocks:
        node = block.node
        while node is not None and id(node) not in found:
            found[id(node)] = node
            node = node.parent
    return sorted(found.values(), key=lambda n: -n.depth)


def _without_surroundings(blocks: list[Block]) -> list[Block]:
    """Drop blocks in doubtful elements, unless these hold most of the page's text."""
    around = nodes_around(blocks)
    if not any(n.doubtful for n in around):
        return blocks
    length = dict.fromkeys(map(id, around), 0)
    for block in blocks:
        length[id(block.node)] += sum(map(len, block.pieces))
    for node in around:
        if node.parent is not None:
            length[id(node.parent)] += length[id(node)]
    for node in reversed(around):
        doubtful = node.doubtful and length[id(node)] < _MOST * length[id(around[-1])]
        node.outside = node.outside or doubtful or (node.parent is not None and node.parent.outside)
    return [b for b in blocks if not b.node.outside]


def _hides(node: Node) -> bool:
    return node.outside or node.doubtful


def page_blocks(html: str) -> list[Block]:
    """Blocks of the page in order, without those outside of any article."""
    root = node = Node("", "", None)
    blocks: list[Block] = []
    block = Block(node)
    linked, at, hidden_inline = False, 0, []

    def add(text: str) -> None:
        if node.outside or hidden_inline or (node.header and node.tag not in _HEADINGS):
            return
        block.pieces.append(text)
        if linked:
            block.linked += len(text)

    while True:
        token = _TOKEN.search(html, at)
        text = html[at : token.start()] if token else html[at:]
        if text:
            add(text)
        if token is None:
            break
        at = token.end()
        closing, tag = token[1], token[2]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _RAW and not closing:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.I).search(html, at)
            at = end.end()
            continue
        if tag in _INLINE:
            if tag == "a":
                linked = not closing
            elif tag == "br":
                add(" ")
            if closing:
                if hidden_inline and hidden_inline[-1] == tag:
                    hidden_inline.pop()
            elif tag not in _VOID and (hidden_inline and hidden_inline[-1] == tag or len(token[3]) > 6 and _hides(_open(tag, token[3], root))):
                hidden_inline.append(tag)
            continue
        if block.pieces:
            blocks.append(block)
        linked, hidden_inline = False, []
        if closing:
            up = node
            while up is not root and up.tag != tag:
                up = up.parent
            if up is not root:
                node = up.parent
        elif tag not in _VOID:
            ends = _ENDS.get(tag, ())
            if node.tag in ends or (node.tag == "p" and tag not in _KEEPS_P):
                node = node.parent
                if tag == "tr" and node.tag == "tr":
                    node = node.parent
            node = _open(tag, token[3], node)
        block = Block(node)
    if block.pieces:
        blocks.append(block)
    return _without_surroundings([b for b in blocks if any(not p.isspace() for p in b.pieces)])
