"""Chat template rendering, escaping and parsing as Spark expressions, using this grammar:

    conversation = begin turn*
    turn         = opener content closer                  (one pair per role in the template)
                 | prefix role separator content suffix   (any other role)

Content never contains a control string, so the grammar is unambiguous. A control string inside a
message is escaped by replacing its first character with a numeric reference, such as ``&#91;``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Level 0 escapes nothing, 1 escapes control strings, 2 adds text that looks like a character
# reference, and 3 adds every character that could start a marker.
ESCAPE_LEVELS = range(4)


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit the turns of a conversation.

    Attributes:
        begin: the beginning-of-sequence (BOS) string that starts every conversation.
        roles: a (role, opener, closer) tuple for each role with dedicated markers.
        other: the (prefix, separator, suffix) around the name and text of any other role.
        controls: control strings reserved for the template. Every closer must start with one.
    """

    begin: str
    roles: tuple[tuple[str, str, str], ...]
    other: tuple[str, str, str]
    controls: tuple[str, ...]

    def __post_init__(self):
        closers = [closer for _, _, closer in self.roles] + [self.other[2]]
        if not all(closer.startswith(self.controls) for closer in closers):
            raise ValueError("every closer must start with a control string")
        if any(marker[:1] in "&#;0123456789" for marker in self._reserved):
            raise ValueError(
                "no marker may be empty or start like part of a numeric reference"
            )

    @property
    def _reserved(self) -> tuple[str, ...]:
        """The strings that must not appear unescaped in a role name."""
        return (*self.controls, self.other[1])

    def render(self, role: Column, text: Column, level: int) -> Column:
        """Render a turn at an escape level as a struct of ``opener``, ``content``, ``closer``."""
        prefix, separator, suffix = map(F.lit, self.other)
        opener = F.concat(prefix, _escape(role, self._reserved, level), separator)
        closer = suffix
        for name, role_opener, role_closer in self.roles:
            opener = F.when(role == name, role_opener).otherwise(opener)
            closer = F.when(role == name, role_closer).otherwise(closer)
        content = _escape(text, self.controls, level)
        return F.struct(
            opener.alias("opener"), content.alias("content"), closer.alias("closer")
        )

    def parse(self, text: Column) -> Column:
        """Parse a conversation into (``role``, ``text``) turns, or null if it is malformed."""
        turns = self.parse_turns(F.substr(text, F.lit(len(self.begin) + 1)))
        return F.when(text.startswith(self.begin), turns)

    def parse_turns(self, text: Column) -> Column:
        """Like ``parse``, but for text without the BOS string."""
        content = _text_until_marker_pattern(self.controls)
        prefix, separator, suffix = map(_regex_escape, self.other)
        patterns = [
            f"{_regex_escape(opener)}{content}{_regex_escape(closer)}"
            for _, opener, closer in self.roles
        ]
        patterns.append(
            f"{prefix}{_text_until_marker_pattern(self._reserved)}{separator}{content}{suffix}"
        )
        # \G anchors each match to the end of the previous one, so parsing stops at the first error.
        raw_turns = F.regexp_extract_all(text, F.lit(rf"\G(?:{'|'.join(patterns)})"), 0)

        def parse_matches(matches: Column) -> Column:
            is_full_match = F.octet_length(F.array_join(matches, "")) == F.octet_length(
                text
            )
            return F.when(
                is_full_match, F.transform(matches, lambda turn: self._read_turn(turn))
            )

        return bind_once(raw_turns, parse_matches)

    def unescape(self, content: Column) -> Column:
        """Restore the original message from ``content``, regardless of its escape level."""
        for character in [*sorted({marker[0] for marker in self._reserved}), "&"]:
            content = F.replace(
                content, F.lit(_char_reference(character)), F.lit(character)
            )
        return content

    def _read_turn(self, raw_turn: Column) -> Column:
        def strip_markers(opener: str, closer: str) -> Column:
            return F.substr(
                raw_turn,
                F.lit(len(opener) + 1),
                F.length(raw_turn) - len(opener + closer),
            )

        def build_turn(role: Column, content: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(content).alias("text"))

        prefix, separator, suffix = self.other
        name = F.substring_index(strip_markers(prefix, suffix), separator, 1)
        content = F.substr(
            strip_markers(prefix, suffix), F.length(name) + len(separator) + 1
        )
        parsed = build_turn(self.unescape(name), content)
        for role, opener, closer in reversed(self.roles):
            is_role = raw_turn.startswith(opener) & raw_turn.endswith(closer)
            parsed = F.when(
                is_role, build_turn(F.lit(role), strip_markers(opener, closer))
            ).otherwise(parsed)
        return parsed


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter where or how often it is used."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _escape(text: Column, markers: tuple[str, ...], level: int) -> Column:
    first_chars = sorted({marker[0] for marker in markers})
    targets = ([], markers, ["&#", *markers], ["&", *first_chars])[level]

    def escape_target(escaped: Column, target: str) -> Column:
        return F.replace(
            escaped, F.lit(target), F.lit(_char_reference(target[0]) + target[1:])
        )

    return reduce(escape_target, targets, text)


def _regex_escape(literal: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in literal)


def _text_until_marker_pattern(markers: tuple[str, ...]) -> str:
    """Build a regex for all text up to the next marker. It is possessive to avoid backtracking."""
    first_chars = _regex_escape("".join(sorted({marker[0] for marker in markers})))
    return f"(?:[^{first_chars}]++|(?!{'|'.join(map(_regex_escape, markers))})[{first_chars}])*+"


INSTRUCT = ChatTemplate(
    begin="<s>",
    roles=(
        ("system", "<<SYS>>", "<</SYS>>"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "", "</s>"),
    ),
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
    controls=(
        "<s>",
        "</s>",
        "<<SYS>>",
        "<</SYS>>",
        "[INST]",
        "[/INST]",
        "[ROLE]",
        "[/ROLE]",
    ),
)

CHATML = ChatTemplate(
    begin="",
    roles=(),
    other=("<|im_start|>", "\n", "<|im_end|>\n"),
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)
