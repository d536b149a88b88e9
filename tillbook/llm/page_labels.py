"""Training data for main-text extraction, generated from an unlabelled crawl.

Some pages can be labelled from their ``<article>`` tag. A model trained only on those would just
learn to detect the tag, so text from the crawl is also inserted into varied synthetic layouts,
where the split between article and boilerplate is known.
"""

import random
from collections.abc import Iterator
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import row_sums, select
from tillbook.llm.dom import parse_page
from tillbook.llm.page_features import SAYS_FURNITURE, PageBatch
from tillbook.llm.texts import with_text_columns
from tillbook.session import materialize

# Maps each page part to its HTML5 tag and common class names.
_LAYOUT_PARTS = {
    "page": ("div", ["page", "wrapper", "container", "layout has-sidebar", "site"]),
    "column": ("main", ["main", "content", "primary", "col-8"]),
    "article": ("article", ["post", "entry", "story", "article"]),
    "title": ("header", ["entry-header", "headline", "title"]),
    "body": ("section", ["entry-content", "article-body", "text", "section"]),
    "header": ("header", ["header", "masthead", "topbar", "top"]),
    "menu": ("nav", ["menu", "nav", "breadcrumbs", "links"]),
    "notice": ("div", ["cookie-notice", "consent", "alert", "popup", "message"]),
    "advert": ("aside", ["ad", "advert", "sponsored", "promo", "banner"]),
    "form": ("form", ["newsletter", "search", "signup"]),
    "related": ("aside", ["related", "share", "tags", "more"]),
    "sidebar": ("aside", ["sidebar", "widget", "rail", "secondary"]),
    "comments": ("section", ["comments", "discussion", "responses", "thread"]),
    "comment": ("article", ["comment", "comment-body", "reply", "item"]),
    "footer": ("footer", ["footer", "legal", "bottom"]),
}
# Placeholder boilerplate for synthetic pages, and fallback text for a crawl that has none.
_NOTICES = [
    "We use cookies on this site.",
    "Sign in to read more.",
    "Subscribe to our newsletter.",
]
_ADVERTS = ["Advertisement", "Sponsored"]
_FOOTERS = ["© Example. All rights reserved.", "Privacy and terms"]
_FILLER = [
    "A sentence that stands in for the text of a page.",
    "Another one follows it.",
]


def label_pages(
    pages: DataFrame,
    sample_size: int = 300,
    layouts: int = 1500,
    max_blocks: int = 2000,
    max_block_chars: int = 2000,
) -> DataFrame:
    """Build training rows (``html``, ``main_text``) from ``pages`` (``page_id``, ``html``).

    Samples ``sample_size`` pages and keeps those with unambiguous article markup. Adds ``layouts``
    synthetic pages built from up to ``max_blocks`` text blocks of the sample, each at most
    ``max_block_chars`` characters long. Null or empty HTML is ignored, duplicate rows count once,
    and an empty crawl produces only synthetic pages.
    """
    hashed_pages = pages.select(F.xxhash64("page_id").alias("draw"), "html")
    sample_keys = hashed_pages.select("draw").orderBy("draw").limit(sample_size)
    sample = hashed_pages.join(F.broadcast(sample_keys), "draw", "left_semi").groupBy(
        "draw"
    )
    sample = sample.agg(F.make_valid_utf8(F.max("html")).alias("html"))
    parsed = materialize(
        with_text_columns(
            sample.selectExpr("html", "html AS text"),
            _label_by_markup,
            "main_text string, blocks array<string>",
        )
    )
    short_blocks = parsed.select(F.explode("blocks").alias("block")).distinct()
    short_blocks = short_blocks.where(F.length("block") <= max_block_chars).orderBy(
        F.xxhash64("block")
    )
    blocks = [row.block for row in short_blocks.limit(max_blocks).collect()] + _FILLER

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, main_texts = zip(
                *(
                    SyntheticLayout(blocks, seed).page()
                    for seed in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch({"html": html, "main_text": main_texts})

    seeds = pages.sparkSession.range(layouts)
    labelled = parsed.where("main_text IS NOT NULL").drop("blocks")
    return labelled.union(
        seeds.mapInArrow(generate_pages, "html string, main_text string")
    )


def _label_by_markup(markup: pa.Array) -> list:
    """Return each page's ``<article>`` text and the page's blocks of mostly non-link text.

    The article text is null unless the page has exactly one ``<article>``, free of boilerplate and
    link-heavy blocks.
    """
    pages = PageBatch([parse_page(page) for page in markup.to_pylist()])
    is_article = pages.by_tag("article".__eq__)
    in_article = pages.forest.hand_down(is_article)
    is_boilerplate = pages.forest.hand_down(pages.says >= SAYS_FURNITURE)
    n_ambiguous = row_sums(
        in_article & (is_boilerplate | (2 * pages.link_chars > pages.chars)),
        pages.offsets,
    )
    is_unambiguous = (row_sums(is_article, pages.offsets) == 1) & (n_ambiguous == 0)

    def select_blocks(mask: np.ndarray) -> list[np.ndarray]:
        texts, offsets = select(np.array(pages.texts, object), pages.offsets, mask)
        return np.split(texts, offsets[1:-1])

    main_texts = [
        "\n".join(blocks) for blocks in select_blocks(in_article & (pages.chars > 0))
    ]
    return [
        pa.array(main_texts, pa.string(), mask=~is_unambiguous),
        pa.array(
            select_blocks(pages.chars > 2 * pages.link_chars), pa.list_(pa.string())
        ),
    ]


class SyntheticLayout:
    """Builder for one synthetic page, with optional semantic tags and descriptive class names."""

    def __init__(self, blocks: list[str], seed: int):
        self.blocks = blocks
        self.random = random.Random(seed)
        self.semantic, self.named = (
            self.random.choice([0, 0.6, 1, 1]) for _ in range(2)
        )
        self.dress: dict[str, tuple[str, str]] = {}
        self.main: list[str] = []

    def page(self) -> tuple[str, str]:
        """Generate the page and return its HTML and main text."""
        if self._chance(0.08):
            return self._bare(), "\n".join(self.main)
        column = self._maybe(0.2, self._links("menu")) + self._maybe(
            0.2, self._advert()
        )
        column += self._article() + self._maybe(0.3, self._links("related"))
        column += self._maybe(0.5, self._comments()) + self._maybe(0.2, self._form())
        columns = [
            self._perhaps(0.6, "column", column),
            self._maybe(0.6, self._sidebar()),
        ]
        self.random.shuffle(columns)
        if not self.semantic and self._chance(0.2):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]

        logo_template = self.random.choice(
            ["<h1>{}</h1>", '<h1><a href="/">{}</a></h1>', "<div>{}</div>"]
        )
        header = logo_template.format(self._words(2)) + self._maybe(
            0.4, f"<p>{self._words(8)}</p>"
        )
        top_parts = [
            self._maybe(0.8, self._part("header", header + self._links("menu"))),
            *columns,
        ]
        top_parts.insert(
            1, self._maybe(0.4, self._links("menu")) + self._maybe(0.3, self._advert())
        )
        footer = self._maybe(0.6, self._links("menu")) + self._remark(_FOOTERS)
        parts = [*top_parts[:2], self._perhaps(0.5, "page", "".join(top_parts[2:]))]
        parts.append(self._maybe(0.9, self._part("footer", footer)))
        notice = self._remark(_NOTICES) + self._maybe(0.5, "<button>OK</button>")
        parts.insert(
            self.random.choice([0, 2, 4]),
            self._maybe(0.5, self._part("notice", notice)),
        )
        body = self._perhaps(0.4, "page", "".join(parts))
        body = f"<form>{body}</form>" if self._chance(0.04) else body
        return f"<html><body>{body}</body></html>", "\n".join(self.main)

    def _bare(self) -> str:
        """Generate a page with no layout around its main content."""
        if self._chance(0.4):
            return self._article()
        paragraph_template = self.random.choice(
            ["<p>{}</p>", "<div>{}</div>", "{}<br>"]
        )
        sizes = self.random.choices([3, 80], k=self.random.randint(1, 2))
        blocks = (
            paragraph_template.format(self._kept(self._phrase(size))) for size in sizes
        )
        return self._perhaps(0.3, "article", "".join(blocks))

    def _article(self) -> str:
        if self._chance(0.03):
            return ""
        title = ""
        if self._chance(0.85):
            tag = self.random.choice(["h1", "h1", "h1", "h2"])
            title = self._perhaps(
                0.25, "title", f"<{tag}>{self._kept(self._phrase(10))}</{tag}>"
            )
        paragraph_template = self.random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br><br>"]
        )
        sections = [
            self._section(paragraph_template)
            for _ in range(self.random.choice([1, 1, 1, 2, 4]))
        ]
        if self._chance(0.45):
            sections = [self._part("body", section) for section in sections]
        footer = self._maybe(0.15, self._part("footer", self._links("related")))
        footer += self._maybe(0.15 * (self.named == 1), self._comments())
        return self._perhaps(0.93, "article", title + "".join(sections) + footer)

    def _section(self, paragraph_template: str) -> str:
        fragments = []
        for _ in range(self.random.choice([1, 2, 3, 5, 9])):
            words = self._kept(self.random.choice(self.blocks)).split(" ")
            if len(words) > 4 and self._chance(0.25):
                words[1:3] = [f'<a href="/">{words[1]} {words[2]}</a>']
            fragments.append(paragraph_template.format(" ".join(words)))
            if self._chance(0.3):
                fragments.append(self._insert())
            if self._chance(0.12):
                adverts = [self._advert()] if 1 in (self.semantic, self.named) else []
                fragments.append(
                    self.random.choice([self._links("related"), self._form(), *adverts])
                )
        return "".join(fragments)

    def _insert(self) -> str:
        """Generate non-paragraph article content, such as a heading, list or table."""
        outer_template, item_template, max_items, max_words = self.random.choice(
            [
                ("{}", "<h2>{}</h2>", 1, 6),
                ("{}", "<h3>{}</h3>", 1, 6),
                ("{}", "<pre>{}</pre>", 1, 30),
                ("<ul>{}</ul>", "<li>{}</li>", 5, 12),
                ("<ol>{}</ol>", "<li>{}</li>", 5, 12),
                ("<dl>{}</dl>", "<dd>{}</dd>", 3, 12),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 40),
                ("<blockquote>{}</blockquote>", "{}", 1, 40),
                ("<table>{}</table>", "<tr><td>{}</td><td>{}</td></tr>", 4, 3),
                (
                    '<figure><img src="/">{}</figure>',
                    "<figcaption>{}</figcaption>",
                    1,
                    10,
                ),
            ]
        )
        items = [
            item_template.format(
                *(
                    self._kept(self._phrase(max_words))
                    for _ in range(item_template.count("{}"))
                )
            )
            for _ in range(self.random.randint(1, max_items))
        ]
        return outer_template.format("".join(items))

    def _links(self, part: str) -> str:
        links = [
            f'<a href="/">{self._words(2 if part == "menu" else 9)}</a>'
            for _ in range(self.random.randint(2, 6))
        ]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        heading = self._maybe(0.5 * (part != "menu"), f"<h3>{self._words(3)}</h3>")
        return self._part(
            part, heading + self.random.choice([list_html, " | ".join(links)])
        )

    def _advert(self) -> str:
        link = self._maybe(0.4, f'<a href="/">{self._words(4)}</a>')
        return self._part("advert", self._remark(_ADVERTS) + link)

    def _form(self) -> str:
        fields = (
            f"<label>{self._words(3)}</label><input><button>{self._words(2)}</button>"
        )
        return self._part("form", self._maybe(0.5, self._remark(_NOTICES)) + fields)

    def _sidebar(self) -> str:
        about = f"<h3>{self._words(3)}</h3>" + self._prose(3)
        parts = [
            self._maybe(0.6, about),
            self._links("related"),
            self._maybe(0.3, self._advert()),
        ]
        return self._part(
            "sidebar", "".join(self.random.sample(parts, self.random.randint(1, 3)))
        )

    def _comments(self) -> str:
        author_template = self.random.choice(
            ["<b>{} wrote:</b>", '<a href="/">{}</a>', "<div>{}</div>", ""]
        )
        reply_link = self._maybe(0.4, '<a href="/">Reply</a>')
        comments = [
            self._part(
                "comment",
                author_template.format(self._words(2)) + self._prose(2) + reply_link,
            )
            for _ in range(self.random.choice([1, 2, 3, 7]))
        ]
        heading = self.random.choice(
            ["<h2>Comments</h2>", f"<h3>{self._words(2)}</h3>", ""]
        )
        thread = (
            self._prose(5)
            if self.named == 1 and self._chance(0.2)
            else "".join(comments)
        )
        return self._part("comments", heading + thread + self._maybe(0.3, self._form()))

    def _prose(self, max_paragraphs: int) -> str:
        blocks = self.random.choices(
            self.blocks, k=self.random.randint(1, max_paragraphs)
        )
        return "".join(f"<p>{escape(block)}</p>" for block in blocks)

    def _remark(self, phrases: list[str]) -> str:
        text = f"{self._maybe(0.6, self.random.choice(phrases))} {self._words(20)}"
        return self.random.choice(["{}", "<p>{}</p>"]).format(text)

    def _part(self, part: str, content: str) -> str:
        if part not in self.dress:
            tag, class_names = _LAYOUT_PARTS[part]
            obfuscated_name = self.random.choice(
                ["", "".join(self.random.choices("bcdfgkqxz", k=5))]
            )
            self.dress[part] = (
                tag if self._chance(self.semantic) else "div",
                (
                    self.random.choice(class_names)
                    if self._chance(self.named)
                    else obfuscated_name
                ),
            )
        tag, class_name = self.dress[part]
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _perhaps(self, probability: float, part: str, content: str) -> str:
        return self._part(part, content) if self._chance(probability) else content

    def _kept(self, text: str) -> str:
        self.main.append(text)
        return escape(text)

    def _phrase(self, max_words: int) -> str:
        words = self.random.choice(self.blocks).split(" ")
        return " ".join(words[: self.random.randint(max_words // 3 + 1, max_words)])

    def _words(self, max_words: int) -> str:
        return escape(self._phrase(max_words))

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
