"""Text blocks of an HTML page, each with the part of the page it stands in."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

# Parts of a page, from never kept to surely the article.
CHROME, LOOSE, MAIN, ARTICLE = range(4)
_NAMED = -1  # chrome by name only: not if it holds the article

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
           "var", "img", "wbr"}
_CHROME_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
# Whole class, id or role names that mark what isn't the article; underscores count as hyphens.
_CHROME_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
                 "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "login", "masthead", "menu",
                 "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup",
                 "promo", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "skip", "social",
                 "sponsor", "sponsored", "subscribe", "toolbar", "widget",
                 "ad-banner", "ad-container", "ad-slot", "ad-unit", "ad-wrapper", "author-box", "breadcrumb-nav",
                 "comment-body", "comment-form", "comment-list", "comments-area", "comments-section", "cookie-banner",
                 "cookie-bar", "cookie-consent", "cookie-notice", "footer-links", "footer-menu", "footer-nav",
                 "footer-widgets", "global-nav", "header-menu", "header-nav", "left-sidebar", "login-form", "main-menu",
                 "main-nav", "main-navigation", "mobile-menu", "mobile-nav", "nav-bar", "nav-links", "nav-menu",
                 "newsletter-form", "newsletter-signup", "page-footer", "page-header", "post-navigation",
                 "primary-menu", "primary-nav", "related-articles", "related-content", "related-posts",
                 "right-sidebar", "search-box", "search-form", "share-bar", "share-buttons", "share-links",
                 "side-bar", "sidebar-left", "sidebar-right", "site-footer", "site-header", "site-nav",
                 "site-navigation", "skip-link", "skip-to-content", "social-icons", "social-links", "social-media",
                 "social-share", "sponsored-content", "top-bar", "top-menu", "top-nav", "widget-area"}


def _part(tag: str, attributes: str) -> int:
    if tag in _CHROME_TAGS:
        return CHROME
    if tag in ("html", "body"):
        return LOOSE
    names = {w for m in _ATTRIBUTE.finditer(attributes) if m[1].lower() in ("class", "id", "role")
             for w in (m[2] or m[3] or m[4] or "").lower().replace("_", "-").split()}
    if names & _CHROME_NAMES:
        return _NAMED
    if tag in _INLINE:  # such as the target of a link to the text
        return LOOSE
    return ARTICLE if tag == "article" or "article" in names else MAIN if tag == "main" or "main" in names else LOOSE


def read_blocks(html: str) -> tuple[list[tuple[str, int]], int]:
    """The page's text blocks with their parts, and the surest part that it has.

    Character references are decoded and white space within a block becomes
    one space.  Comments, scripts and styles have no text.  An element left
    open ends with the one around it.  Articles inside an element that is
    chrome by name, such as comments, count only if the page marks no other
    article and one of them is longer than the text that it would have instead.
    """
    blocks, parts, best, articles = [], [], LOOSE, 0
    open_: list[tuple[str, int, int]] = [("", LOOSE, 0)]  # tag, part, and number of the article inside chrome
    at, found = 0, _TOKEN.search(html)

    def close_block() -> None:
        if text := " ".join("".join(parts).split()):
            blocks.append((text, *open_[-1][1:]))
        parts.clear()

    while found:
        if found.start() > at:
            parts.append(unescape(html[at:found.start()]))
        at, tag = found.end(), (found[2] or "").lower()
        if tag == "br":
            parts.append(" ")
        elif tag and tag not in _INLINE:
            close_block()
        if tag and found[1]:
            if any(tag == name for name, *_ in open_):
                while open_[-1][0] != tag:
                    open_.pop()
                open_.pop()
        elif tag in _RAW:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag and tag not in _VOID and not found[3].endswith("/"):
            if tag == "p" and open_[-1][0] == "p":
                open_.pop()
            own, (_, around, held) = _part(tag, found[3]), open_[-1]
            part = CHROME if CHROME in (own, around) else _NAMED if _NAMED in (own, around) else max(own, around)
            if part == _NAMED and not held and (own >= MAIN or tag in ("article", "main")):
                articles += 1
                part, held = ARTICLE, articles
            if tag in _INLINE and part != around:
                close_block()
            open_.append((tag, part, held))
            if not held:
                best = max(best, part)
        found = _TOKEN.search(html, at)
    parts.append(unescape(html[at:]))
    close_block()
    inside = Counter()
    for text, part, held in blocks:
        if held and part == ARTICLE:
            inside[held] += len(text)
    shown = best < ARTICLE and max(inside.values(), default=0) > sum(len(t) for t, part, _ in blocks if part == best)
    if shown:
        best = ARTICLE
    return [(t, CHROME if part == _NAMED or held and not shown else part) for t, part, held in blocks], best
