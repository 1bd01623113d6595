"""A small tolerant HTML reader: the tree of a page's blocks, and the text of each.

Inline markup is dissolved into the text around it. Each block of text knows whether it stands in the page's
declared article, and whether its surroundings are declared to be something else: menus, headers, footers, side
bars, notices, adverts, forms or reader comments.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from dataclasses import dataclass, field

# Elements that start a new block of text.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary
    table tbody td tfoot th thead tr ul
""".split())
# Elements whose content is not markup.
RAW_TAGS = frozenset("script style textarea title noscript iframe template xmp noembed noframes".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
FOREIGN_TAGS = frozenset("head nav footer aside form menu dialog button select svg canvas object audio video".split())
# An opening tag on the left ends an open element on the right.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tr": {"td", "th", "tr"}, "option": {"option"}}

# Words in class, id or role attributes that declare a part of the page to be something other than the article.
FOREIGN_NAMES = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary footer contentinfo masthead banner
    notice notices notification cookie cookies consent gdpr alert popup modal overlay newsletter subscribe signup
    ad ads advert adverts advertisement advertisements advertising adsense sponsor sponsored promo promotion
    comment comments commentlist disqus reply replies respond reactions share sharing social related recommended
    pagination pager search login toolbar widget
""".split())
HEADER_NAMES = frozenset("header topbar".split())

# Blocks nested deeper hang side by side at this depth of the tree, as browsers do it; their text is kept.
MAX_DEPTH = 250

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>)|<[!?/][^>]*>", re.S)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role|itemprop|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_NOT_HERE = re.compile(r"\b(?:no|has|with|without)[-_]\w+", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


@dataclass
class Block:
    """One stretch of text between block borders."""

    text: str
    declared: bool  # in an article or the main part
    foreign: bool  # in a menu, footer, advert and so on


@dataclass
class Node:
    """A block element; a leaf labelled ``#`` stands for a block of text."""

    label: str
    children: list["Node"] = field(default_factory=list)
    block: int = -1


def _attributes(tag: str, source: str) -> tuple[bool, bool, bool]:
    """Whether an element declares the article, something foreign, or a header."""
    article, names, hidden = tag in ("article", "main"), set(), False
    if "=" in source or "hidden" in source:
        for name, value in _NAMED.findall(source.rstrip("/>")):
            name, value = name.lower(), value.strip("\"'")
            if name == "hidden" or name == "aria-hidden" and value == "true":
                hidden = True
            elif name == "itemprop":
                article |= value == "articleBody"
            elif name == "role" and value in ("main", "article"):
                article = True
            else:
                names |= {w.lower() for w in _WORDS.findall(_NOT_HERE.sub(" ", value))}
    wide = tag in ("html", "body", "main")  # names there speak of the layout
    foreign = hidden or tag in FOREIGN_TAGS or not wide and bool(names & FOREIGN_NAMES)
    return article, foreign, tag == "header" or not wide and bool(names & HEADER_NAMES)


def parse(source: str) -> tuple[Node, list[Block]]:
    """The block tree of a page, and its blocks of text in page order. Anything is accepted as HTML."""
    root = Node("page")
    blocks: list[Block] = []
    # Open elements: tag, node, in the article, foreign.
    stack: list[tuple[str, Node, bool, bool]] = [("", root, False, False)]
    open_tags: Counter[str] = Counter()
    run: list[str] = []

    def leave(depth: int) -> None:
        open_tags.subtract(tag for tag, *_ in stack[depth:])
        del stack[depth:]

    def flush() -> None:
        text = " ".join(references.unescape("".join(run)).split())
        run.clear()
        if text:
            _, node, declared, foreign = stack[-1]
            node.children.append(Node("#", block=len(blocks)))
            blocks.append(Block(text, declared, foreign))

    # No markup ends behind the last bracket, so a search for an end never runs on in vain.
    at, end, last = 0, len(source), source.rfind(">") + 1
    while at < end:
        found = _MARKUP.search(source, at, last)
        if found is None:
            run.append(source[at:])
            break
        if found.start() > at:
            run.append(source[at:found.start()])
        at = found.end()
        tag = found[2]
        if tag is None:
            if source.startswith("<!--", found.start()) and not source.endswith("-->", found.start(), at):
                break  # an open comment hides the rest
            continue
        tag = tag.lower()
        if found[1]:
            if tag in BLOCK_TAGS or tag in FOREIGN_TAGS or open_tags[tag] > 0:
                flush()
                if open_tags[tag] > 0:
                    leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            continue
        if tag in RAW_TAGS:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at, last)
            at = close.end() if close else end
            continue
        if tag == "br":
            run.append(" ")
            continue
        article, foreign, header = _attributes(tag, found[3])
        if tag not in BLOCK_TAGS and not foreign:
            continue
        flush()
        if tag in VOID_TAGS:
            continue
        if tag in BLOCK_TAGS and stack[-1][0] == "p" or stack[-1][0] in ENDS.get(tag, ()):
            leave(len(stack) - 1)
        if tag == "body" or tag == "tr" and stack[-1][0] == "tr":
            while len(stack) > 1 and stack[-1][0] in ("head", "tr"):
                leave(len(stack) - 1)
        _, _, declared, outer = stack[-1]
        node = Node(tag)
        stack[min(len(stack), MAX_DEPTH) - 1][1].children.append(node)
        open_tags[tag] += 1
        # A header outside the article is the site's; one inside holds the article's title.
        stack.append((tag, node, declared or article, outer or foreign or header and not (declared or article)))
    flush()
    return root, blocks
