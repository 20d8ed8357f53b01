"""Block elements of an HTML page with their text and features."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np

#: Elements whose contents are never text of the page; those of the first row are not markup either.
_RAW = frozenset("script style title textarea".split())
_SILENT = _RAW | frozenset("noscript template svg select button iframe object canvas math".split())
#: Quantifiers are possessive and every tag ends at the end of the page, so each character is read once.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)
    (?P<attributes>(?:[\s/=]++|[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+))?)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE)
#: Elements that run inside a block; every other element makes a block of its own.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output "
    "picture progress q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr input".split())
_VOID = frozenset("area base col embed hr link meta param track frame".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Words in tags, classes, ids and roles that go with everything but the article.
_AROUND = frozenset(
    "ad ads advert advertisement alert aside author banner bio breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog discussion disqus feedback footer form gdpr header hidden legal login "
    "masthead menu message meta modal nav navbar navigation newsletter notice notification pager pagination popup promo "
    "promotion rail recommended related replies reply respond search share sharing sidebar signup site skip social sponsor "
    "sponsored subscribe tags teaser toolbar topbar trending widget".split())
#: Words that go with the article.
_ARTICLE = frozenset("article blog body content entry main page post story text".split())

FEATURES = ("around", "article", "around_above", "article_above", "depth", "siblings", "place", "same_tag", "children",
            "own_text", "own_links", "text", "links", "stops", "words_per_block", "share", "paragraph", "heading", "item")


@dataclass
class Block:
    tag: str
    attributes: str
    parent: int
    depth: int
    names: frozenset[str]
    children: list[int] = field(default_factory=list)
    pieces: list[int] = field(default_factory=list)
    text: int = 0
    links: int = 0
    stops: int = 0


class Page:
    """``blocks`` in page order (the first is the page itself) and ``texts`` as (block, text)."""

    def __init__(self, html: str | None):
        self.blocks = [Block("html", "", -1, 0, frozenset())]
        self.texts: list[tuple[int, str]] = []
        self._links: list[int] = []
        stack, gathered, linked, in_link, at = [0], [], 0, False, 0
        html = html or ""

        def flush() -> None:
            nonlocal linked
            text = " ".join(unescape("".join(gathered)).split())
            if text:
                self.blocks[stack[-1]].pieces.append(len(self.texts))
                self.texts.append((stack[-1], text))
                self._links.append(min(linked, len(text)))
            gathered.clear()
            linked = 0

        endless: set[str] = set()
        while token := _TOKEN.search(html, at):
            if token.start() > at:
                gathered.append(html[at:token.start()])
                linked += in_link * (token.start() - at)
            at = token.end()
            tag = (token["tag"] or "").lower()
            if not tag:
                continue
            if tag in _SILENT:
                if not token["close"] and (tag in _RAW or not token["attributes"].endswith("/")) and tag not in endless:
                    end = re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.IGNORECASE).search(html, at)
                    if end or tag in _RAW:
                        at = end.end() if end else len(html)
                    else:
                        endless.add(tag)
                continue
            if tag in _INLINE:
                if tag == "br":
                    gathered.append(" ")
                elif tag == "a":
                    in_link = not token["close"]
                continue
            flush()
            in_link = False
            if token["close"]:
                for level in range(len(stack) - 1, 0, -1):
                    if self.blocks[stack[level]].tag == tag:
                        del stack[level:]
                        break
            elif tag not in _VOID and tag not in ("html", "head", "body"):
                top = self.blocks[stack[-1]].tag
                if len(stack) > 1 and (top == "p" or top in _CLOSES.get(tag, ())):
                    stack.pop()
                attributes = token["attributes"]
                named = " ".join(filter(None, (v for m in _ATTRIBUTE.findall(attributes) for v in m)))
                names = frozenset(part.lower() for part in _NAME_PART.findall(named)) | {tag}
                self.blocks[stack[-1]].children.append(len(self.blocks))
                self.blocks.append(Block(tag, attributes, stack[-1], len(stack), names))
                stack.append(len(self.blocks) - 1)
        gathered.append(html[at:])
        flush()

    def features(self) -> np.ndarray:
        """One row of ``FEATURES`` for each block."""
        blocks = self.blocks
        for (owner, text), links in zip(self.texts, self._links):
            block = blocks[owner]
            block.text += len(text)
            block.links += links
            block.stops += text.count(".") + text.count(",")
        own = [(b.text, b.links) for b in blocks]
        pieces = [len(b.pieces) for b in blocks]
        for i in range(len(blocks) - 1, 0, -1):
            block, parent = blocks[i], blocks[blocks[i].parent]
            parent.text, parent.links, parent.stops = (
                parent.text + block.text, parent.links + block.links, parent.stops + block.stops)
            pieces[block.parent] += pieces[i]
        rows, above = [], []
        for i, block in enumerate(blocks):
            around, article = len(block.names & _AROUND) > 0, len(block.names & _ARTICLE) > 0
            up_around, up_article = above[block.parent] if i else (False, False)
            above.append((around or up_around, article or up_article))
            siblings = blocks[block.parent].children if i else [0]
            rows.append((around, article, up_around, up_article, block.depth, len(siblings), 0.0, 0.0, len(block.children),
                         own[i][0], own[i][1] / (own[i][0] + 1), block.text, block.links / (block.text + 1),
                         block.stops / (block.text + 1), block.text / (pieces[i] + 1), block.text / (blocks[0].text + 1),
                         block.tag == "p", block.tag in ("h1", "h2", "h3", "h4", "h5", "h6"), block.tag in ("li", "td", "dd")))
        found = np.array(rows, dtype=float)
        for block in blocks:
            tags = [blocks[c].tag for c in block.children]
            counts = Counter(tags)
            for place, (child, tag) in enumerate(zip(block.children, tags)):
                found[child, 6:8] = place / len(tags), counts[tag] / len(tags)
        return found

    def article(self, log_odds: np.ndarray) -> str:
        """The article's text by the best consistent choice over the whole tree.

        A block is before the article (0), part of it (1) or cut out of it (2).
        Below 0 come 0 and 1, below 1 come 1 and 2, below 2 only 2, so nothing
        inside a removed part returns, and the choice with the highest sum of
        log odds wins.
        """
        best = np.column_stack([-log_odds, log_odds, -log_odds])
        for i in range(len(best) - 1, 0, -1):
            parent = self.blocks[i].parent
            best[parent] += max(best[i, 0], best[i, 1]), max(best[i, 1], best[i, 2]), best[i, 2]
        states = np.zeros(len(best), int)
        states[0] = best[0, 1] > best[0, 0]
        for i in range(1, len(best)):
            state = states[self.blocks[i].parent]
            states[i] = state if state == 2 else state + (best[i, state + 1] > best[i, state])
        return "\n".join(text for owner, text in self.texts if states[owner] == 1)
