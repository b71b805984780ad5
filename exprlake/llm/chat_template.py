"""Chat templates defined by a grammar, with rendering validated by parsing the output.

    conversation := turn*
    turn         := opener(role) body closer(role)
                  | name_opener body name_closer body other_closer
    body         := any text without a control string

Characters in a body are escaped as ``&#<code point>;``.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

_CHAR_REFERENCE_PATTERN = r"&#[0-9]+;"


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn with its escaped body span and the end offset of its closer, in code points."""

    turn: Turn
    body: tuple[int, int]
    end: int


class RenderedConversation(NamedTuple):
    """Formatted text, the span of each turn's body, and the number of escaped turns."""

    text: str
    bodies: list[tuple[int, int]]
    n_escaped: int


def _build_alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(set(strings), key=lambda s: (-len(s), s))))


class ChatTemplate:
    """Renders and parses conversations using per-role delimiters.

    ``roles`` maps each role to its opener and closer. Any other role is rendered by name, using
    the three delimiters in ``other_roles``. ``reserved`` lists additional strings that must not
    appear in a body, usually because the tokenizer treats them as special tokens.
    """

    def __init__(
        self,
        roles: Mapping[str, tuple[str, str]],
        other_roles: tuple[str, str, str],
        reserved: Sequence[str] = (),
    ):
        self._roles = dict(roles)
        self._other = other_roles
        self._role_of = {opener: role for role, (opener, _) in roles.items()}
        openers = {*self._role_of, other_roles[0]}
        controls = {
            *openers,
            *(closer for _, closer in roles.values()),
            other_roles[2],
            *reserved,
        }
        if len(openers) <= len(roles) or not all((*controls, other_roles[1])):
            raise ValueError(
                "Markers must not be empty, and each role needs its own opener."
            )
        self._opener = re.compile(_build_alternation_pattern(openers))
        self._control = re.compile(_build_alternation_pattern(controls))

        first_chars = {marker[0] for marker in (*controls, other_roles[1], "&")}
        self._characters = {f"&#{ord(char)};": char for char in first_chars}
        # Level 0 escapes nothing, level 1 escapes the first character of each control string or
        # character reference, and level 2 escapes every character that could start a marker.
        self._escape_levels = [
            re.compile(pattern, re.DOTALL)
            for pattern in (
                f"(?={_build_alternation_pattern(controls)}|{_CHAR_REFERENCE_PATTERN}).",
                _build_alternation_pattern(first_chars),
            )
        ]

    def _escape(self, text: str, level: int) -> str:
        if level == 0:
            return text
        return self._escape_levels[level - 1].sub(
            lambda match: f"&#{ord(match[0])};", text
        )

    def unescape(self, body: str) -> str:
        """Return the original text of an escaped body."""
        return re.sub(
            _CHAR_REFERENCE_PATTERN,
            lambda match: self._characters.get(match[0], match[0]),
            body,
        )

    def _write(self, turn: Turn, level: int) -> str:
        if turn.role in self._roles:
            opener, closer = self._roles[turn.role]
        else:
            name_opener, name_closer, closer = self._other
            opener = name_opener + self._escape(turn.role, level) + name_closer
        return opener + self._escape(turn.text, level) + closer

    def _read(self, text: str, position: int) -> ParsedTurn | None:
        """Parse the turn at ``position``, or return ``None`` if no valid turn starts there."""
        opener = self._opener.match(text, position)
        if not opener:
            return None
        if opener[0] in self._role_of:
            role = self._role_of[opener[0]]
            start = opener.end()
            closer = self._roles[role][1]
        else:
            _, name_closer, closer = self._other
            name_end = text.find(name_closer, opener.end())
            if name_end < 0 or self._control.search(text, opener.end(), name_end):
                return None
            role = self.unescape(text[opener.end() : name_end])
            start = name_end + len(name_closer)
        control = self._control.search(text, start)
        if not control or control[0] != closer:
            return None
        turn = Turn(role, self.unescape(text[start : control.start()]))
        return ParsedTurn(turn, (start, control.start()), control.end())

    def parse(self, text: str) -> list[Turn]:
        """Parse formatted text into turns, raising ``ValueError`` if it is malformed."""
        turns, position = [], 0
        while position < len(text):
            parsed = self._read(text, position)
            if not parsed:
                raise ValueError(f"No well-formed turn starts at position {position}.")
            turns.append(parsed.turn)
            position = parsed.end
        return turns

    def render(self, turns: Sequence[Turn]) -> RenderedConversation:
        """Format turns so that they round-trip exactly through :meth:`parse`.

        All turns are first rendered unescaped. Any turn that does not parse back to the same
        content and offsets is retried at the next escape level until it does.
        """
        levels = [0] * len(turns)
        while max(levels, default=0) <= len(self._escape_levels):
            segments = [self._write(turn, level) for turn, level in zip(turns, levels)]
            text, offsets = "".join(segments), [0, *accumulate(map(len, segments))]
            parsed_turns = [self._read(text, start) for start in offsets[:-1]]
            conflicts = [
                parsed is None or (parsed.turn, parsed.end) != (turn, end)
                for parsed, turn, end in zip(parsed_turns, turns, offsets[1:])
            ]
            if not any(conflicts):
                return RenderedConversation(
                    text, [p.body for p in parsed_turns], sum(map(bool, levels))
                )
            levels = [level + conflict for level, conflict in zip(levels, conflicts)]
        raise ValueError(
            "The template is ambiguous: its markers collide even with escaped text."
        )


INSTRUCT = ChatTemplate(
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("<s>[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other_roles=("[ROLE]", "[TURN]", "[/TURN]"),
    reserved=("<s>", "[INST]"),
)

CHAT_ML = ChatTemplate(
    roles={},
    other_roles=("<|im_start|>", "\n", "<|im_end|>\n"),
    reserved=("<|im_end|>",),
)
