"""Labelled training pages from a small grammar.

No labelled pages exist, so layouts, names and lengths are drawn at random and
each part of the article is marked with the attribute ``data-article``, which is
no feature.  The texts are filler; only their shape counts.
"""

from __future__ import annotations

import random
from collections.abc import Callable

ARTICLE_MARK = "data-article"
_FRAMES = ('article', 'article', 'main', 'div class="post-content"', 'div id="content"', 'div class="entry"',
           'section class="story"', 'div class="article-body"', 'div')
_COMMENTS = ('div class="comments"', 'section id="comments"', 'div class="reader-comments"', 'ol class="comment-list"')
_ASIDES = ('aside', 'div class="sidebar"', 'div class="related-posts"', 'div class="widget"', 'section class="newsletter"')
_NOTICES = ('div class="cookie-notice"', 'div id="consent-banner"', 'div class="alert notice"', 'div role="dialog"')
_ADVERTS = ('div class="ad"', 'div class="advert"', 'div id="sponsored"', 'div class="promo-banner"')


def _element(name: str, *contents: str) -> str:
    return f"<{name}>{''.join(contents)}</{name.split()[0]}>"


def training_page(dice: random.Random) -> str:
    """One page with its article marked."""
    def sentence(least: int, most: int) -> str:
        words = ["x" * dice.randint(2, 9) + dice.choice(["", "", "", "", "", ",", "."]) for _ in range(dice.randint(least, most))]
        return " ".join(words) + "."

    def links(count: int) -> str:
        return _element("ul", *(_element("li", f"<a href='/'>{sentence(1, 3)}</a>") for _ in range(count)))

    def some(chance: float, part: Callable[[], str]) -> str:
        return part() if dice.random() < chance else ""

    def own(name: str, *contents: str) -> str:
        return f"<{name} {ARTICLE_MARK}>{''.join(contents)}</{name.split()[0]}>"

    def advert() -> str:
        return _element(dice.choice(_ADVERTS), dice.choice([sentence(3, 30), _element("p", sentence(3, 40))]))

    def aside() -> str:
        return _element(dice.choice(_ASIDES), _element("h3", sentence(1, 4)), dice.choice([links(4), _element("p", sentence(5, 60))]))

    def notice() -> str:
        return _element(dice.choice(_NOTICES), _element("p", sentence(5, 40)))

    def form() -> str:
        return _element("form", _element("p", sentence(2, 15)), _element("div", sentence(1, 5)))

    def comments() -> str:
        return _element(dice.choice(_COMMENTS), _element("h3", sentence(1, 3)), *(
            _element(dice.choice(["div", "li", "article"]), _element("p", sentence(3, 80))) for _ in range(dice.randint(1, 6))))

    def passage() -> str:
        return dice.choices([
            lambda: own("p", sentence(1, 150)),
            lambda: own("h2", sentence(1, 8)),
            lambda: own("ul", *(own("li", sentence(2, 30)) for _ in range(dice.randint(2, 6)))),
            lambda: own("blockquote", own("p", sentence(5, 50))),
            lambda: own("div", own("p", sentence(2, 90))),
            lambda: own("table", *(own("tr", own("td", sentence(1, 5)), own("td", sentence(1, 9))) for _ in range(3))),
            lambda: own("pre", sentence(3, 40)),
        ], [14, 2, 1, 1, 1, 0.5, 0.5])[0]()

    inside = [own("h1", sentence(1, 14))] if dice.random() < 0.8 else []
    for _ in range(dice.choice([1, 2, 4, 8, 16])):
        inside += [passage(), some(0.06, dice.choice([advert, aside, form, notice]))]
    inside.append(some(0.15, comments))
    around = [some(0.8, lambda: _element("nav", links(dice.randint(2, 9)))),
              some(0.4, lambda: _element("header", sentence(1, 10), some(0.5, lambda: links(4)))),
              some(0.3, notice), some(0.6, advert), some(0.25, aside), some(0.15, form)]
    dice.shuffle(around)
    parts = [*around, own(dice.choice(_FRAMES), *inside), some(0.3, comments), some(0.3, aside), some(0.2, advert),
             some(0.85, lambda: _element(dice.choice(["footer", 'div class="footer"', 'div id="site-footer"']), sentence(2, 40)))]
    return _element("body", *parts if dice.random() < 0.6 else [_element(dice.choice(["div", 'div id="wrapper"']), *parts)])
