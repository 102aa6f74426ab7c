"""Makes page layouts with known main text, on which the page extractor is trained.

Layouts follow common habits of web pages: semantic elements or plain ``div`` with
telling or meaningless names, adverts and forms inside articles, comments that read
like articles. Main text runs start with ``MARK``. Words are random letters, so that
nothing is learned about a language.
"""

from __future__ import annotations

from random import Random

MARK = "\ue000"


class Layout:
    """Writes pages from one random source."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def words(self, low: int, high: int) -> str:
        """Random words, mostly in sentences."""
        pick, made = self.random, []
        for i in range(pick.randint(low, high)):
            word = "".join(pick.choices("etaoinshrdlucmfwypvbgké", k=pick.randint(1, 10)))
            made.append((word.capitalize() if i == 0 or pick.random() < 0.1 else word) + pick.choice(["", "", "", "", "", "", ",", "."]))
        return " ".join(made) + pick.choice([".", ".", ".", "", "!"])

    def name(self, names: str) -> str:
        """Attributes with one of the names, at times with a prefix, or none that tells anything."""
        if self.chance(0.12):
            return self.random.choice(["", ' class="c12"', ' class="box inner"', ' id="x7"'])
        name = self.random.choice(names.split())
        name = self.random.choice([name, name, name, f"site-{name}", f"{name}-wrap", f"{name} block"])
        return f' {self.random.choice(["class", "class", "id"])}="{name}"'

    def links(self, low: int, high: int, most: int = 3) -> str:
        item = lambda: f'<a href="/x">{self.words(1, most)}</a>'
        count = self.random.randint(low, high)
        if self.chance(0.7):
            return "<ul>" + "".join(f"<li>{item()}</li>" for _ in range(count)) + "</ul>"
        return self.random.choice([" | ", " ", " &middot; "]).join(item() for _ in range(count))

    def element(self, tag: str, names: str, inside: str, semantic: float = 0.5) -> str:
        """The inside in a telling element, or in a ``div`` with a telling name."""
        tag, name = (tag, self.name(names) if self.chance(0.3) else "") if self.chance(semantic) else ("div", self.name(names))
        return f"<{tag}{name}>{inside}</{tag}>"

    def menu(self) -> str:
        return self.element("nav", "nav menu navigation breadcrumb navbar", self.links(2, 12), 0.6)

    def advert(self) -> str:
        text = self.words(2, 40)
        return f'<div{self.name("ad ads advert sponsored promo banner advertisement")}>{text if self.chance(0.6) else f"<p>{text}</p>"}</div>'

    def notice(self) -> str:
        return f'<div{self.name("cookie notice consent alert popup gdpr")}><p>{self.words(5, 40)}</p><button>{self.words(1, 2)}</button></div>'

    def form(self) -> str:
        inside = f"<label>{self.words(1, 4)}</label><input name=q><button>{self.words(1, 2)}</button>"
        return f'<form{self.name("search newsletter subscribe login")}><p>{self.words(2, 20)}</p>{inside}</form>'

    def header(self) -> str:
        return self.element("header", "header masthead topbar branding", f"<div>{self.words(1, 5)}</div>" + self.menu() * self.chance(0.4))

    def footer(self) -> str:
        text = self.random.choice(["&copy; ", "", "© 2024 "]) + self.words(2, 40)
        return self.element("footer", "footer copyright bottom", (text if self.chance(0.5) else f"<p>{text}</p>") + self.links(0, 5) * self.chance(0.4), 0.6)

    def sidebar(self) -> str:
        inside = f"<h3>{self.words(1, 4)}</h3>" + self.links(2, 8, 9) + f"<p>{self.words(3, 40)}</p>" * self.chance(0.5)
        return self.element("aside", "sidebar widget related recommended popular", inside)

    def comments(self) -> str:
        tag = self.random.choice(["div", "li", "article", "div"])
        one = lambda: f'<{tag}{self.name("comment reply comment")}><span>{self.words(1, 2)}</span><p>{self.words(3, 70)}</p></{tag}>'
        return self.element("section", "comments replies discussion responses", f"<h3>{self.words(1, 3)}</h3>" + "".join(one() for _ in range(self.random.randint(1, 8))), 0.0)

    def paragraph(self) -> str:
        """One block of main text."""
        kind, text = self.random.random(), MARK + self.words(1, self.random.choice([3, 15, 60, 150]))
        if kind < 0.75:
            text = text.replace(" ", f' <a href="/y">{self.words(1, 3)}</a> ', 1) if self.chance(0.15) else text
            return f"<p>{'<b>' * self.chance(0.1)}{text}" + "</p>" * self.chance(0.9)
        if kind < 0.85:
            return "<ul>" + "".join(f"<li>{MARK}{self.words(1, 12)}</li>" for _ in range(self.random.randint(1, 6))) + "</ul>"
        if kind < 0.9:
            return "<table>" + "".join(f"<tr><td>{MARK}{self.words(1, 3)}</td><td>{MARK}{self.words(1, 3)}</td></tr>" for _ in range(3)) + "</table>"
        return self.random.choice([f"<h2>{MARK}{self.words(1, 8)}</h2>", f"<h3>{MARK}{self.words(1, 8)}</h3>", f"<blockquote>{text}</blockquote>",
                                   f"<div>{text}</div>", f"<pre>{text}</pre>", f"<figure><img src=a><figcaption>{MARK}{self.words(2, 12)}</figcaption></figure>"])

    def article(self) -> str:
        title = self.random.choice([f"<h1>{MARK}{self.words(1, 12)}</h1>", f"<header><h1>{MARK}{self.words(1, 12)}</h1></header>", ""])
        parts = [self.paragraph() for _ in range(self.random.choice([1, 3, 8, 16]))]
        for extra in (self.advert, self.form, self.sidebar, lambda: f'<div{self.name("share social tags")}>{self.links(2, 5)}</div>'):
            if self.chance(0.12):
                parts.insert(self.random.randint(1, len(parts)), extra())
        body = "".join(parts)
        if self.chance(0.3):
            body = f'<div{self.name("content body text entry-content prose")}>{body}</div>'
        if self.chance(0.15):
            return title + self.element("article", "article content post story main entry", body)
        return self.element("article", "article content post story main entry", title + body, 0.6)

    def page(self) -> str:
        """One whole page."""
        middle = self.article() + self.comments() * self.chance(0.35)
        if self.chance(0.3):
            middle = self.element("main", "main content container", middle)
        side = self.sidebar() * self.chance(0.4)
        middle = side + middle if self.chance(0.5) else middle + side
        before = [part() for part in (self.header, self.menu, self.notice, self.advert, self.form) if self.chance(0.45)]
        after = [part() for part in (self.advert, self.notice, self.menu, self.form) if self.chance(0.15)]
        body = "".join(before) + middle + "".join(after) + self.footer() * self.chance(0.85)
        if self.chance(0.35):
            body = f'<div{self.name("wrapper page container layout")}>{body}</div>'
        return f"<!DOCTYPE html><html><head><title>{self.words(1, 9)}</title></head><body>{body}</body></html>"
