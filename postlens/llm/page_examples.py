"""Composes labelled pages in the layouts of common sites, to train the extraction of main texts.

Each page has an article and some of the parts that usually surround or
interrupt it.  The words are random, so that a model learns from the structure
and the shape of texts, not from a language.
"""

from __future__ import annotations

import random

#: How sites usually tag and name the parts of a page.
PARTS = {
    "menu": (("nav", "ul", "div"), ("menu", "nav", "navbar", "navigation", "breadcrumb", "tabs", "toc")),
    "header": (("header", "div"), ("header", "masthead", "topbar", "logo", "branding", "top")),
    "footer": (("footer", "div"), ("footer", "copyright", "legal", "imprint", "bottom")),
    "sidebar": (("aside", "div", "section"), ("sidebar", "related", "widget", "popular", "recommended", "teaser", "side")),
    "notice": (("div", "section", "dialog"), ("cookie", "notice", "consent", "alert", "newsletter", "subscribe", "popup",
                                              "modal", "gdpr", "message", "warning")),
    "advert": (("div", "aside", "section"), ("ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo",
                                             "banner")),
    "form": (("form",), ("form", "search", "login", "signup", "contact")),
    "comments": (("div", "section", "ol"), ("comments", "comment", "reply", "replies", "discussion", "responses",
                                            "disqus", "feedback")),
    "share": (("div", "ul"), ("share", "social", "tags", "follow")),
}
ARTICLE = (("article", "main", "section", "div", "div", "div"),
           ("article", "post", "entry", "content", "story", "text", "body", "main"))
WRAPPERS = ("page", "wrapper", "container", "site", "row", "column", "inner", "grid", "layout")
SYLLABLES = "ka lo mi ter an de ré sch ou ing pa on ti vé ñar el us 日 本 во".split()


class _Composer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.lines: list[str] = []

    def some(self, least: int, most: int) -> range:
        return range(self.random.randint(least, most))

    def words(self, least: int, most: int) -> str:
        return " ".join("".join(self.random.choice(SYLLABLES) for _ in self.some(1, 4)) for _ in self.some(least, most))

    def sentences(self, least: int, most: int) -> str:
        return " ".join(self.words(1, 18).capitalize() + self.random.choice("....!?") for _ in self.some(least, most))

    def element(self, kind: tuple, content: str, bare: float) -> str:
        """``content`` in an element of this kind; a share of ``bare`` has no name, or one that says nothing."""
        tag, name = self.random.choice(kind[0]), self.random.choice(kind[1])
        if self.random.random() < bare:
            name = self.random.choice(("", self.random.choice(WRAPPERS), f"x{self.random.randrange(99)}"))
        elif self.random.random() < 0.4:
            name = self.random.choice((f"{name}-{self.random.choice(WRAPPERS)}", f"site-{name}", f"{name}_1", f"{name} box"))
        return f'<{tag} {self.random.choice(("class", "id"))}="{name}">{content}</{tag}>'

    def part(self, name: str) -> str:
        if name in ("menu", "share"):
            content = "".join(f"<li><a href='/'>{self.words(1, 2)}</a></li>" for _ in self.some(2, 9))
        elif name == "header":
            content = f"<{(tag := self.random.choice(('p', 'h1', 'h2', 'div')))}>{self.words(1, 6)}</{tag}>"
        elif name == "footer":
            content = f"&copy; {self.words(1, 3)} &middot; {self.sentences(1, 2)}" + "".join(
                f"<p><a href='/'>{self.words(1, 3)}</a></p>" for _ in self.some(0, 4))
        elif name == "form":
            content = "".join(f"<label>{self.words(1, 3)}</label><input>" for _ in self.some(1, 4)) + (
                f"<p>{self.sentences(0, 1)}</p><button>{self.words(1, 2)}</button>")
        elif name == "comments":
            content = f"<h3>{self.words(1, 3)}</h3>" + "".join(
                f"<div><b>{self.words(1, 2)}</b><p>{self.sentences(1, 5)}</p></div>" for _ in self.some(1, 6))
        elif name == "sidebar":
            content = f"<h3>{self.words(1, 3)}</h3>" + "".join(self.random.choice((
                f"<li><a href='/'>{self.words(2, 9)}</a></li>", f"<p>{self.sentences(1, 2)}</p>")) for _ in self.some(1, 6))
        else:
            content = self.random.choice(("<p>{}</p>", "{}")).format(self.sentences(1, 3)) + self.random.choice(
                ("", f"<button>{self.words(1, 2)}</button>", f"<a href='/'>{self.words(1, 3)}</a>"))
        plain = self.random.random() < 0.5 and PARTS[name][0][0] in ("nav", "header", "footer", "aside", "form")
        return f"<{(tag := PARTS[name][0][0])}>{content}</{tag}>" if plain else self.element(PARTS[name], content, 0)

    def told(self, tag: str, text: str) -> str:
        self.lines.append(text)
        return f"<{tag}>{text}</{tag}>"

    def article(self) -> str:
        blocks = [self.told("h1", self.words(2, 12))] if self.random.random() < 0.8 else []
        for _ in self.some(1, 14):
            draw = self.random.random()
            if draw < 0.75:
                blocks.append(self.told("p", self.sentences(1, self.random.choice((1, 2, 9)))))
            elif draw < 0.85:
                blocks.append(self.told(self.random.choice(("h2", "h3")), self.words(1, 7)))
            elif draw < 0.9:
                blocks.append("<ul>" + "".join(self.told("li", self.words(1, 12)) for _ in self.some(1, 5)) + "</ul>")
            elif draw < 0.95:
                blocks.append(self.told(self.random.choice(("blockquote", "div", "pre", "td")), self.sentences(1, 3)))
            else:
                blocks.append(self.part(self.random.choice(("advert", "share", "sidebar", "notice", "menu", "form"))))
        blocks += [self.part(name) for name in ("share", "comments", "form", "footer") if self.random.random() < 0.15]
        return self.element(ARTICLE, "".join(blocks), 0.4)

    def page(self) -> tuple[str, str]:
        before = [self.part(name) for name in ("notice", "header", "menu", "advert", "form", "sidebar")
                  if self.random.random() < 0.4]
        after = [self.part(name) for name in ("share", "advert", "comments", "sidebar", "form", "menu", "notice", "footer")
                 if self.random.random() < 0.4]
        self.random.shuffle(before)
        body = "".join([*before, self.article(), *after])
        for _ in self.some(0, 2):
            body = self.element((("div",), WRAPPERS), body, 0)
        return f"<html><body>{body}</body></html>", "\n".join(self.lines)


def example_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """``count`` pages as (html, main text), always the same ones for one seed."""
    return [_Composer(seed + i).page() for i in range(count)]
