"""Generate synthetic training pages, for use without labelled data: placeholder articles in random site layouts.

The model relies mostly on structure rather than words, so placeholder text works as well as real prose and the
ground truth is known by construction. Layouts use semantic tags, descriptive or opaque class names, or tables.
"""

import random

_STYLES = ("semantic", "named", "opaque")

# Maps each page component to its semantic HTML tag and typical class names.
_PARTS = {
    "header": ("header", ["header", "masthead", "site-header"]),
    "menu": ("nav", ["menu", "navbar", "main-nav", "breadcrumbs"]),
    "notice": ("div", ["cookie-banner", "notice", "consent"]),
    "advert": ("div", ["ad", "advert", "sponsored-content", "promo"]),
    "sidebar": ("aside", ["sidebar", "related-posts", "widget"]),
    "form": ("form", ["newsletter", "search"]),
    "comments": ("section", ["comments", "discussion"]),
    "comment": ("article", ["comment", "reply", "post"]),
    "footer": ("footer", ["footer", "site-footer", "legal"]),
    "main": ("main", ["main", "content", "container", "page with-sidebar"]),
    "article": ("article", ["post", "article", "story", "content"]),
    "heading": ("header", ["entry-header", "title"]),
    "body": ("div", ["entry-content", "article-body", "text"]),
    "section": ("section", ["section", "chapter"]),
}
_PARAGRAPHS = ("<p>{}</p>", "<div>{}</div>", '<p class="t">{}</p>', "{}<br>")
_AUTHORS = (
    "<div>{}</div>",
    "<b>{}</b>",
    '<a href="/">{}</a>',
    "<h4>{}</h4>",
    "<p>{} says:</p>",
    "",
)
_NOTICES = (
    "We use cookies.",
    "Subscribe to our newsletter.",
    "Sign in to read on.",
    "Advertisement",
    "Sponsored",
)


def labelled_page(seed: int) -> tuple[str, str]:
    """Return the HTML and ground-truth main text of one synthetic page."""
    site = _SyntheticSite(seed)
    return site.page(), "\n".join(site.content)


class _SyntheticSite:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = self.random.choice(_STYLES)
        self.has_classes = self.chance(0.7)
        self.content: list[str] = []

    def page(self) -> str:
        title = self.words(1, 10)
        columns = [
            self.article(title)
            + self.some(0.4, self.comments, self.advert, self.sidebar, self.form)
        ]
        columns.insert(self.chance(0.7), self.some(0.5, self.sidebar))
        top = self.some(0.6, self.header, self.menu, self.notice, self.advert)
        bottom = self.some(0.2, self.comments, self.advert, self.notice) + self.some(
            0.85, self.footer
        )
        if self.style != "semantic" and self.chance(0.25):
            rows = [[top], columns, [self.legal() if self.chance(0.5) else bottom]]
            body = f"<table>{''.join('<tr><td>' + '<td>'.join(cells) for cells in rows)}</table>"
        else:
            body = top + self.perhaps_in("main", "".join(columns)) + bottom
        for wrapper, probability in (("div", 0.3), ("div", 0.1), ("form", 0.03)):
            body = (
                f"<{wrapper}>{body}</{wrapper}>" if self.chance(probability) else body
            )
        return f"<title>{title if self.chance(0.7) else ''} | {self.words(1, 2)}</title>{body}"

    def article(self, title: str) -> str:
        heading_tag = self.random.choices(("h1", "h2", None), (8, 1, 1))[0]
        heading = ""
        if heading_tag:
            heading = f"<{heading_tag}>{self.kept(title)}</{heading_tag}>"
            if self.chance(0.15):
                lead = self.some(0.4, lambda: f"<p>{self.kept(self.words(3, 30))}</p>")
                heading = self.part("heading", heading + lead)
        (template,) = self.random.choices(_PARAGRAPHS, (12, 2, 1, 1))
        count = self.random.choice((1, 1, 2, 3, 5, 8, 14))
        max_words = self.random.choice((6, 40, 120, 300))

        def generate_blocks() -> str:
            blocks = (
                template.format(self.prose(max_words)) + self.some(0.2, self.inset)
                for _ in range(count)
            )
            return "".join(
                block + self.some(0.04, self.advert, self.advert, self.inset_clutter)
                for block in blocks
            )

        if self.chance(0.15):
            section_template = self.part("section", "<h2>{}</h2>{}")
            sections = range(self.random.randint(2, 3))
            body = "".join(
                section_template.format(self.kept(self.words(1, 7)), generate_blocks())
                for _ in sections
            )
        elif self.chance(0.1):
            wrapper = self.part("body", "{}")
            body = (
                wrapper.format(generate_blocks())
                + self.some(0.7, self.advert)
                + wrapper.format(generate_blocks())
            )
        else:
            body = generate_blocks()
        body = self.part("body", body) if self.chance(0.3) else body
        article_html = (
            heading
            + body
            + self.some(0.08, self.menu, self.comments, self.inset_clutter)
        )
        return self.part("article", article_html) if self.chance(0.93) else article_html

    def prose(self, max_words: int) -> str:
        words = self.kept(self.words(1, max_words)).split()
        if self.chance(0.2):
            start = self.random.randrange(len(words))
            stop = start + self.random.randint(1, 8)
            words[start:stop] = [f'<a href="/">{" ".join(words[start:stop])}</a>']
        return " ".join(words)

    def inset(self) -> str:
        wrapper, item, count = self.random.choice(
            [
                ("{}", "<h2>{}</h2>", 1),
                ("<ul>{}</ul>", "<li>{}</li>", 4),
                (
                    "<blockquote>{}</blockquote>",
                    self.random.choice(("{}", "<p>{}</p>")),
                    1,
                ),
                ("<table>{}</table>", "<tr><td>{}</td><td>{}</td></tr>", 3),
                ("<div>{}</div>", "<p>{}</p>", 2),
            ]
        )
        max_words = self.random.choice((3, 12, 40))
        return wrapper.format(
            (item * count).format(
                *(self.prose(max_words) for _ in range(item.count("{}") * count))
            )
        )

    def inset_clutter(self) -> str:
        """Generate in-article boilerplate with descriptive markup, since nothing else distinguishes it from content."""
        role = self.random.choice(("sidebar", "footer", "notice", "form", "advert"))
        return self.part(role, self.paragraphs(2, 40), self.random.choice(_STYLES[:2]))

    def header(self) -> str:
        template = self.random.choice(
            (
                "<h1>{}</h1>",
                '<h1><a href="/">{}</a></h1>',
                '<a href="/">{}</a>',
                "<div>{}</div>",
            )
        )
        return self.part(
            "header",
            template.format(self.words(1, 3))
            + self.some(0.4, self.menu, self.paragraphs),
        )

    def menu(self) -> str:
        return self.part("menu", self.links(2))

    def notice(self) -> str:
        text = f"{self.some(0.5, lambda: self.random.choice(_NOTICES))} {self.words(4, 50)}"
        text = f"<p>{text}</p>" if self.chance(0.5) else text
        return self.part(
            "notice",
            text + self.some(0.5, lambda: f"<button>{self.words(1, 2)}</button>"),
        )

    def advert(self) -> str:
        templates = (
            '<a href="/">{}</a>',
            '<p><a href="/">{}</a></p>',
            "Advertisement {}",
        )
        return self.part(
            "advert", self.random.choice((*templates, "{}")).format(self.words(2, 25))
        )

    def sidebar(self) -> str:
        extras = self.some(0.5, lambda: f"<h3>{self.words(1, 3)}</h3>") + self.some(
            0.5, lambda: self.paragraphs(3, 90)
        )
        return self.part("sidebar", extras + self.some(0.8, lambda: self.links(10)))

    def form(self) -> str:
        fields = f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>"
        return self.perhaps_in(
            "form", f"<form>{self.some(0.5, self.paragraphs)}{fields}</form>"
        )

    def comments(self) -> str:
        author_template = self.random.choice(_AUTHORS)
        comment_template = self.part("comment", "{}")
        max_words = self.random.choice((20, 60, 200))
        posts = "".join(
            comment_template.format(
                author_template.format(self.words(1, 2)) + self.paragraphs(2, max_words)
            )
            for _ in range(self.random.choice((1, 2, 3, 5, 9)))
        )
        return self.part(
            "comments", self.some(0.5, lambda: f"<h3>{self.words(1, 2)}</h3>") + posts
        )

    def footer(self) -> str:
        return self.part(
            "footer",
            self.legal() + self.some(0.4, lambda: self.links(2), self.paragraphs),
        )

    def legal(self) -> str:
        return self.random.choice(("© {}", "<p>© {}</p>", "<p>{}</p>", "{}")).format(
            self.words(2, 30)
        )

    def links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.random.randint(2, 6))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.7)
            else " | ".join(links)
        )

    def paragraphs(self, max_paragraphs: int = 1, max_words: int = 20) -> str:
        return "".join(
            f"<p>{self.words(3, max_words)}</p>"
            for _ in range(self.random.randint(1, max_paragraphs))
        )

    def part(self, role: str, inner_html: str, style: str | None = None) -> str:
        style = style or (
            self.style if self.chance(0.85) else self.random.choice(_STYLES)
        )
        tag, class_names = _PARTS[role]
        class_name = self.random.choice(class_names)
        if style == "opaque":
            class_name = f"x{self.random.randrange(999)}" if self.has_classes else ""
        elif style == "semantic" and tag not in ("div", "section") and self.chance(0.7):
            class_name = ""
        tag = tag if style == "semantic" else "div"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def perhaps_in(self, role: str, inner_html: str) -> str:
        return self.part(role, inner_html) if self.chance(0.5) else inner_html

    def some(self, probability: float, *builders) -> str:
        return "".join(
            builder()
            for builder in self.random.sample(builders, len(builders))
            if self.chance(probability)
        )

    def kept(self, text: str) -> str:
        self.content.append(text)
        return text

    def words(self, min_words: int, max_words: int) -> str:
        return self.random.randbytes(3 * self.random.randint(min_words, max_words)).hex(
            " ", 3
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
