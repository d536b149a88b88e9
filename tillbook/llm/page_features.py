"""Extraction of a fixed number of categorical features for each DOM node in a batch of pages."""

import re
import zlib
from itertools import chain

import numpy as np
import pandas as pd

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tillbook.llm.dom import CONTROL_TAGS, Node
from tillbook.llm.tree_model import Forest

# Bit flags for whether an element's tag or name suggests main content or boilerplate.
SAYS_CONTENT, SAYS_FURNITURE = 1, 2

# Tags, and keywords in class names, ids and roles, that commonly mark content or boilerplate.
_CONTENT_TAGS = frozenset(["article", "main"])
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
_CONTENT_NAME = re.compile(
    r"article|content|entry|story|(?<![a-z])(body|main|post|text)(?![a-z])"
)
_BOILERPLATE_NAME = re.compile(
    r"advert|alert|banner|breadcrumb|byline|comment(?!ary)|complementary|consent|contentinfo|cookie"
    r"|copyright|dialog|discuss|disqus|footer|gdpr|header|legal|login|masthead|menu|modal|navbar"
    r"|navigation|newsletter|notice|overlay|pagina|popular|popup|promo|recommend|related|repl[iy]"
    r"|respon[ds]e?s?(?![a-z])|share|sidebar|signup|social|sponsor|subscri|teaser|toolbar|topbar"
    r"|trending|widget|(?<![a-z])(ads?|aside|foot|logo|meta|nav|rail|search|side|tags)(?![a-z])"
)
# Phrases typical of notices, adverts and forms. Only matched against short blocks.
_BOILERPLATE_CUE = re.compile(
    r"©|advertis|cookie|newsletter|privacy|rights reserved|sign (in|up)|sponsor|subscribe"
    r"|(comments?|repl(y|ies)|says:|wrote:)( |$)"
)
_MAX_CUE_CHARS = 200
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table td th tr"
    " ul".split()
)


class PageBatch:
    """Columnar representation of the DOM nodes in a batch of parsed pages.

    Attributes:
        offsets: index of each page's root node, followed by the total node count.
        page: page index of each node.
        says: content and boilerplate hint flags from each node's own tag and name.
    """

    def __init__(self, parsed_pages: list[list[Node]]):
        self.offsets = lengths_to_offsets(
            np.array([len(nodes) for nodes in parsed_pages])
        )
        self.page = offsets_to_row_indices(self.offsets)
        parents, depths, tags, names, self.texts, link_chars = zip(
            *chain.from_iterable(parsed_pages)
        )
        self.depths = np.array(depths)
        self.link_chars = np.array(link_chars)
        self.parents = np.where(self.depths > 0, parents + self.offsets[self.page], -1)
        self.forest = Forest(self.parents, self.depths)
        self.chars = np.array([len(text) for text in self.texts])
        self._tags, self._names = (
            pd.factorize(np.array(x, object)) for x in (tags, names)
        )
        self.says = self.by_tag(_tag_hint) | self._by_name(_name_hint)

    def by_tag(self, func) -> np.ndarray:
        """Return the result of ``func`` for each node's tag."""
        codes, tags = self._tags
        return np.array([func(tag) for tag in tags])[codes]

    def _by_name(self, func) -> np.ndarray:
        codes, names = self._names
        return np.array([func(name) for name in names])[codes]

    def features(self) -> np.ndarray:
        """Return one row of 64-bit feature hashes per node."""
        forest = self.forest
        index = np.arange(len(self.page))
        parents = np.where(self.parents >= 0, self.parents, index)
        is_text = self.chars > 0
        is_prose = self.by_tag(_PROSE_TAGS.__contains__)
        node_type = np.where(is_text, 2 + is_prose[parents], is_prose)
        tag_hash = self.by_tag(_hash_text)[np.where(is_text, parents, index)]
        name_hash = self._by_name(lambda name: _hash_text(re.sub(r"\d+", "", name)))

        chars, link_chars, n_blocks = map(
            forest.sum_up, (self.chars, self.link_chars, is_text)
        )
        n_cues = forest.sum_up(
            np.array([_has_boilerplate_cue(text) for text in self.texts])
        )
        n_controls = forest.sum_up(self.by_tag(CONTROL_TAGS.__contains__))
        sibling_group, _ = pd.factorize(
            mix64(parents.astype(np.uint64)) + (tag_hash + name_hash).astype(np.uint64)
        )

        headline = self._headline(chars, link_chars)
        headline_rel = self._relation(headline)
        # Ancestors of the headline are not boilerplate, even with a name like "has-sidebar".
        inherited_hints = forest.hand_down(
            np.where(headline_rel == _ABOVE, self.says & 1, self.says)
        )
        prose_chars = (self.chars - self.link_chars) * (
            inherited_hints < SAYS_FURNITURE
        )
        subtree_prose = forest.sum_up(prose_chars)
        prose_fraction = subtree_prose / np.maximum(
            subtree_prose[self.offsets[self.page]], 1
        )
        story_rel = self._relation(
            self._story(headline_rel, subtree_prose - chars[headline][self.page])
        )
        densest_rel = self._relation(self._densest(prose_chars, parents, is_prose))

        link_density_bin = np.digitize(
            link_chars / np.maximum(chars, 1), [0.01, 0.25, 0.5, 0.8]
        )
        length_bin = np.digitize(chars, [1, 15, 40, 100, 300, 1000])
        values = [
            tag_hash,
            name_hash,
            self.says * 8 + headline_rel,
            inherited_hints * 8 + story_rel,
            inherited_hints * 8 + link_density_bin,
            link_density_bin * 8 + length_bin,
            headline_rel * 64 + story_rel * 8 + densest_rel,
            densest_rel * 8 + np.digitize(prose_fraction, [0.001, 0.1, 0.3, 0.6, 0.9]),
            story_rel * 4
            + np.minimum(np.bincount(sibling_group)[sibling_group] * (n_blocks > 1), 3),
            np.minimum(n_blocks, 3) * 8
            + np.digitize(chars / np.maximum(n_blocks, 1), [20, 50, 120]),
            (2 * n_cues >= np.maximum(n_blocks, 1)) * 2 + (n_cues > 0),
            (n_controls > 0) * 8 + headline_rel,
        ]
        keys = (np.column_stack(values) * 4 + node_type[:, None]).astype(np.uint64)
        return mix64(keys * GOLDEN_GAMMA + np.arange(len(values), dtype=np.uint64))

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Return each page's first highest-scoring node, or -1 if no score is positive."""
        best = np.lexsort((-scores, self.page))[self.offsets[:-1]]
        return np.where(scores[best] > 0, best, -1)

    def _headline(self, chars: np.ndarray, link_chars: np.ndarray) -> np.ndarray:
        """Find each page's headline: an h1 or h2, preferably unlinked and followed by text."""
        heading_score = self.by_tag(lambda tag: {"h1": 6, "h2": 3}.get(tag, 0)) * (
            chars > 0
        )
        is_header = self.by_tag("header".__eq__)
        in_content = self.forest.hand_down(self.says == SAYS_CONTENT)
        in_boilerplate = self.forest.hand_down(
            (self.says == SAYS_FURNITURE) & ~(is_header & in_content)
        )
        prose_offsets = lengths_to_offsets(self.chars - self.link_chars)
        index = np.arange(len(heading_score))
        next_prose = (
            prose_offsets[np.minimum(index + 8, self.offsets[self.page + 1])]
            - prose_offsets[index]
        )
        scores = (
            heading_score
            + in_content
            + (next_prose > chars + 60)
            - 2 * (link_chars > 0)
            - 8 * in_boilerplate
        )
        return self._best(scores * (heading_score > 0))

    def _story(self, headline_rel: np.ndarray, body_chars: np.ndarray) -> np.ndarray:
        """Find the headline's nearest ancestor that contains enough of the page's other prose."""
        min_chars = np.clip(body_chars[self.offsets[self.page]] // 8, 1, 300)
        return self._best(
            (self.depths + 1) * (headline_rel == _ABOVE) * (body_chars >= min_chars)
        )

    def _densest(
        self, prose_chars: np.ndarray, parents: np.ndarray, is_prose: np.ndarray
    ) -> np.ndarray:
        """Find the element on each page whose direct child paragraphs contain the most prose."""
        containers = np.where(is_prose[parents], parents[parents], parents)
        return self._best(np.bincount(containers, prose_chars, len(prose_chars)))

    def _relation(self, anchors: np.ndarray) -> np.ndarray:
        """Return each node's position relative to its page's anchor node, or 0 if there is none."""
        anchor = anchors[self.page]
        index = np.arange(len(self.page))
        ends = index + self.forest.sum_up(np.ones(len(index)))
        conditions = [
            anchor < 0,
            ends <= anchor,
            index < anchor,
            index == anchor,
            index < ends[anchor],
        ]
        return np.select(conditions, [0, _BEFORE, _ABOVE, _SAME, _BELOW], _AFTER)


_BEFORE, _ABOVE, _SAME, _BELOW, _AFTER = range(1, 6)


def _hash_text(text: str) -> int:
    return zlib.crc32(text.encode(errors="replace"))


def _tag_hint(tag: str) -> int:
    return SAYS_CONTENT * (tag in _CONTENT_TAGS) + SAYS_FURNITURE * (
        tag in _BOILERPLATE_TAGS
    )


def _name_hint(name: str) -> int:
    is_content = bool(_CONTENT_NAME.search(name))
    is_boilerplate = bool(_BOILERPLATE_NAME.search(name))
    return SAYS_CONTENT * is_content + SAYS_FURNITURE * is_boilerplate


def _has_boilerplate_cue(text: str) -> bool:
    return 0 < len(text) <= _MAX_CUE_CHARS and bool(
        _BOILERPLATE_CUE.search(text.lower())
    )
