"""Labelled web pages for training the page model.

Pages are put together from the layouts that sites use: each has an article
among menus, headers, sidebars, adverts, notices, forms, comments and footers,
under the element and class names common for them.  Elements whose text is
content carry the attribute ``data-content``.  The words are invented.
"""

from __future__ import annotations

import random

from clinarc.llm.page_text import MARK

#: Boilerplate by the names its elements go under.
LINKS = ["nav", "navbar", "menu", "main-menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "tags", "tag-list", "related", "related-posts", "share", "social",
         "share-buttons", "toc", "links", "categories", "archive", "recommended", "read-more", "skip-link", "language", "toolbar", "sitemap"]
SHORT = ["ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "promotion", "cookie", "cookie-notice", "cookie-banner", "consent", "gdpr", "notice", "alert",
         "popup", "modal", "overlay", "newsletter", "subscribe", "signup", "login", "search", "search-form", "widget", "sidebar", "side", "aside", "copyright", "legal",
         "disclaimer", "masthead", "header", "page-header", "site-header", "top", "topbar", "logo", "footer", "site-footer", "bottom", "paywall", "donate", "survey", "poll"]
LONG = ["comments", "comment", "comment-list", "responses", "replies", "reply", "discussion", "disqus", "user-comments", "reviews", "sidebar", "about-author", "author-box", "footer"]
ARTICLE = ["content", "article", "post", "entry", "entry-content", "post-content", "article-body", "story", "story-body", "main", "main-content", "text", "body-text", "page-content",
           "article-content", "blog-post", ""]
OUTER = ["page", "wrapper", "container", "wrap", "layout", "site", "row", "outer", "inner", "col", ""]


class _Maker:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        return " ".join("".join(self.rng.choices("abdefghiklmnoprstuvw", k=self.rng.randint(1, 9))) for _ in range(self.rng.randint(low, high)))

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(3, 18).capitalize() + self.rng.choice("....?!") for _ in range(self.rng.randint(low, high)))

    def element(self, tag: str, name: str, inner: str, content: bool = False) -> str:
        named = f' {self.rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{named}{f' {MARK}' if content else ''}>{inner}</{tag}>"

    def links(self) -> str:
        items = [f'<a href="/x">{self.words(1, 4)}</a>' for _ in range(self.rng.randint(2, 8))]
        return self.rng.choice([f"<ul><li>{'</li><li>'.join(items)}</li></ul>", " | ".join(items), f"<div>{'</div><div>'.join(items)}</div>"])

    def boilerplate(self) -> str:
        kind = self.rng.random()
        if kind < 0.35:
            return self.element(self.rng.choice(["nav", "div", "ul", "section", "nav"]), self.rng.choice([*LINKS, ""]), self.links()) if self.rng.random() < 0.5 else \
                self.element("div", self.rng.choice(LINKS), self.links())
        if kind < 0.7:
            text = self.sentences(1, 2)
            return self.rng.choice([self.element("div", self.rng.choice(SHORT), text), self.element("div", self.rng.choice(SHORT), f"<p>{text}</p>"),
                                    self.element("aside", self.rng.choice(["", *SHORT]), f"<p>{text}</p>"), self.element("form", "", f"<p>{self.words(2, 8)}</p><button>{self.words(1, 2)}</button>"),
                                    self.element("header", "", f"<h1>{self.words(1, 4)}</h1><p>{self.words(2, 8)}</p>"), self.element("footer", "", text), self.element("footer", "", f"<p>{text}</p>")])
        comments = "".join(self.element(self.rng.choice(["div", "li", "article", "p"]), self.rng.choice(["", "comment", "reply"]), f"<p>{self.sentences(1, 5)}</p>") for _ in range(self.rng.randint(1, 5)))
        return self.element(self.rng.choice(["div", "section", "aside", "ol"]), self.rng.choice(LONG), self.rng.choice(["", f"<h3>{self.words(1, 3)}</h3>"]) + comments)

    def content(self) -> str:
        """Blocks of an article; now and then an advert or the like stands among them."""
        blocks = [f"<h1 {MARK}>{self.words(2, 12)}</h1>"] if self.rng.random() < 0.8 else []
        for _ in range(self.rng.randint(1, 12)):
            text = self.sentences(1, 8)
            blocks.append(self.rng.choice([
                *[f"<p {MARK}>{text}</p>"] * 9, f"<h2 {MARK}>{self.words(2, 7)}</h2>", f"<blockquote {MARK}><p>{text}</p></blockquote>", f"<pre {MARK}>{text}</pre>",
                f"<ul {MARK}><li>{text}</li><li>{self.sentences(1, 2)}</li><li>{self.words(2, 7)}</li></ul>", f"<table {MARK}><tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr></table>",
                f"<div {MARK}>{text}</div>", f'<p {MARK}>{text} <a href="/y">{self.words(1, 5)}</a> {self.words(1, 8)}.</p>']))
        if self.rng.random() < 0.3:
            blocks.insert(self.rng.randint(0, len(blocks)), self.boilerplate())
        return "".join(blocks)

    def page(self) -> str:
        if self.rng.random() < 0.1:  # nothing but the text, and no frame around it
            return self.content()
        article = self.element(self.rng.choice(["article", "article", "main", "div", "div", "section"]), self.rng.choice(ARTICLE), self.content())
        if self.rng.random() < 0.3:
            article = self.element(self.rng.choice(["main", "div", "section"]), self.rng.choice([*OUTER, *ARTICLE]), article + self.boilerplate() * (self.rng.random() < 0.3))
        before, after = ("".join(self.boilerplate() for _ in range(self.rng.randint(0, 4))) for _ in range(2))
        body = before + article + after
        if self.rng.random() < 0.1:
            return body
        return f"<html><head><title>{self.words(2, 6)}</title></head><body>{self.element('div', self.rng.choice(OUTER), body) if self.rng.random() < 0.4 else body}</body></html>"


def labelled_pages(n: int = 800, seed: int = 11) -> list[str]:
    """``n`` labelled pages, the same ones for the same seed."""
    maker = _Maker(seed)
    return [maker.page() for _ in range(n)]
