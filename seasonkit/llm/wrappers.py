"""Wrappers: what the pages of one host have in common, as a pattern of elements and texts.

A page is a tree of elements with texts as leaves.  Two trees are aligned part by
part: parts that both have are merged, a part that only one has becomes
optional, parts in a row that look alike become one repeated part, and texts
that differ make a slot.  A wrapper is the merge of any number of pages and can
be merged with others, in any grouping, so a host's pages need never be in one
place.  It holds counts instead of pages and stays small: rare parts and texts
drop out once there are many, which leaves counts low by a few percent at most.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Sequence

TEXT = "#text"
# Elements that repeat as they stand; others are repeated from three alike in a row.
ITEMS = {"p", "li", "tr", "dt", "dd", "option", "blockquote", "pre"}

MAX_TEXTS = 64
MAX_PARTS = 128
# Rows of parts are aligned exactly up to this many pairs.
_LONG = 40_000


class Part:
    """An element or text of a wrapper.

    ``pages`` counts the pages that have it, and ``texts`` those with a certain
    text (by fingerprint) in this place.  ``places`` tells which blocks of a
    page a text part stands for, in the tree of a single page."""

    __slots__ = ("name", "pages", "repeated", "parts", "texts", "places", "shape")

    def __init__(self, name: str) -> None:
        self.name = name
        self.pages = 1
        self.repeated = False
        self.parts: list[Part] = []
        self.texts: dict[int, int] = {}
        self.places: list[tuple[int, int]] = []
        self.shape = hash(name)  # in a page: the same for elements built alike


def page_tree(paths: Iterable[Sequence[tuple[int, str]]], texts: Iterable[int]) -> Part:
    """The tree of a page from the path (element number and name) and fingerprint of each text block."""
    root = Part("page")
    open_: list[tuple[int, Part]] = []
    for place, (path, text) in enumerate(zip(paths, texts, strict=True)):
        depth = 0
        while depth < min(len(open_), len(path)) and open_[depth][0] == path[depth][0]:
            depth += 1
        del open_[depth:]
        for number, name in path[depth:]:
            part = Part(name)
            (open_[-1][1] if open_ else root).parts.append(part)
            open_.append((number, part))
        leaf = Part(TEXT)
        leaf.texts[text] = 1
        leaf.places.append((text, place))
        (open_[-1][1] if open_ else root).parts.append(leaf)
    waiting = [root]
    for part in waiting:
        waiting += part.parts
    for part in reversed(waiting):  # inner parts first, however deep
        part.shape = hash((part.name, *[inner.shape for inner in part.parts]))
        part.parts = _repeated_groups(_repeats(part.parts))
    return root


def _repeats(parts: list[Part]) -> list[Part]:
    """Join parts in a row that look alike into repeated ones."""
    out: list[Part] = []
    start = 0
    while start < len(parts):
        first, end = parts[start], start + 1
        if first.name in ITEMS:
            while end < len(parts) and parts[end].name == first.name:
                end += 1
        elif first.name != TEXT:
            while end < len(parts) and parts[end].shape == first.shape:
                end += 1
            if end - start < 3:
                end = start + 1
        for other in parts[start + 1 : end]:
            merge(first, other, same_page=True)
            first.repeated = True
        out.append(first)
        start = end
    return out


def _look(part: Part) -> tuple[str, str]:
    """The name of a part and of the first one in it."""
    return part.name, part.parts[0].name if part.parts else ""


def _likeness(a: Part, b: Part) -> int:
    """How well two parts of one name fit: better if they begin alike, best if they share a text."""
    if _look(a) != _look(b):
        return 1
    return 4 if not a.parts or a.parts[0].texts.keys().isdisjoint(b.parts[0].texts) else 8


def _group(parts: list[Part], size: int) -> Part:
    """One part for rounds of ``size`` parts each."""
    group = Part("+".join([part.name for part in parts[:size]]))
    group.parts, group.repeated = parts[:size], len(parts) > size
    for i, part in enumerate(parts[size:]):
        merge(group.parts[i % size], part, same_page=True)
    return group


def _repeated_groups(parts: list[Part]) -> list[Part]:
    """Join rounds of two to four different parts, such as headings with their text, into repeated groups."""
    for size in range(2, 5):
        names = [part.name for part in parts]
        out, start = [], 0
        while start < len(parts):
            end, mixed = start + size, len(set(names[start : start + size])) > 1
            while mixed and end + size <= len(parts) and names[start : start + size] == names[end : end + size]:
                end += size
            if end > start + size:
                out.append(_group(parts[start:end], size))
                start = end
            else:
                out.append(parts[start])
                start += 1
        parts = out
    return parts


def _with_groups_of(parts: list[Part], others: list[Part]) -> list[Part]:
    """Join single rounds of the groups that only the other side has."""
    names = [part.name for part in parts]
    for other in others:
        size = other.name.count("+") + 1
        if size > 1 and other.name not in names:
            wanted = other.name.split("+")
            at = next((i for i in range(len(names) - size + 1) if names[i : i + size] == wanted), None)
            if at is not None:
                parts = [*parts[:at], _group(parts[at : at + size], size), *parts[at + size :]]
                names[at : at + size] = [other.name]
    return parts


def pairs(left: list[Part], right: list[Part]) -> list[tuple[Part | None, Part | None]]:
    """Align two rows of parts: those of one name are paired in order, where there is a
    choice those with like parts, and the others stand alone."""
    if [_look(part) for part in left] == [_look(part) for part in right]:
        return list(zip(left, right))
    left, right = _with_groups_of(left, right), _with_groups_of(right, left)
    if len(left) * len(right) > _LONG:
        return _next_pairs(left, right)
    looks = [_look(part) for part in right]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left) - 1, -1, -1):
        name = left[i].name
        row, below = best[i], best[i + 1]
        for j in range(len(right) - 1, -1, -1):
            row[j] = max(below[j], row[j + 1])
            if name == looks[j][0]:
                row[j] = max(row[j], below[j + 1] + _likeness(left[i], right[j]))
    out: list[tuple[Part | None, Part | None]] = []
    i = j = 0
    while i < len(left) and j < len(right):
        if left[i].name == looks[j][0] and best[i][j] == best[i + 1][j + 1] + _likeness(left[i], right[j]):
            out.append((left[i], right[j]))
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            out.append((left[i], None))
            i += 1
        else:
            out.append((None, right[j]))
            j += 1
    return out + [(part, None) for part in left[i:]] + [(None, part) for part in right[j:]]


def _next_pairs(left: list[Part], right: list[Part]) -> list[tuple[Part | None, Part | None]]:
    """Align very long rows: each part is paired with the next of its name."""
    names, out, at = [part.name for part in right], [], 0
    for part in left:
        found = names.index(part.name, at) if part.name in names[at : at + MAX_PARTS] else None
        if found is None:
            out.append((part, None))
        else:
            out += [(None, other) for other in right[at:found]] + [(part, right[found])]
            at = found + 1
    return out + [(None, other) for other in right[at:]]


def merge(into: Part, other: Part, same_page: bool = False) -> None:
    """Merge ``other`` into ``into``.  Within one page nothing counts twice."""
    waiting = [(into, other)]
    while waiting:
        a, b = waiting.pop()
        if not same_page:
            a.pages += b.pages
        a.repeated |= b.repeated
        a.places += b.places
        for text, n in b.texts.items():
            a.texts[text] = 1 if same_page else a.texts.get(text, 0) + n
        if not same_page and len(a.texts) > 2 * MAX_TEXTS:
            a.texts = dict(sorted(a.texts.items(), key=lambda item: (-item[1], item[0]))[:MAX_TEXTS])
        if a.parts or b.parts:
            aligned = pairs(a.parts, b.parts)
            waiting += [(x, y) for x, y in aligned if x is not None and y is not None]
            a.parts = [x if x is not None else y for x, y in aligned]
            if not same_page and len(a.parts) > 2 * MAX_PARTS:
                rare = sorted(part.pages for part in a.parts)[-MAX_PARTS]
                a.parts = [part for part in a.parts if part.pages > rare or part.pages * 32 > a.pages]


def fixed_blocks(page: Part, wrapper: Part) -> set[int]:
    """The blocks of ``page`` whose text most pages of the wrapper have in the same place."""
    fixed: set[int] = set()
    waiting = [(page, wrapper)]
    while waiting:
        part, known = waiting.pop()
        fixed.update(place for text, place in part.places if 2 * known.texts.get(text, 0) > wrapper.pages)
        if part.parts and known.parts:
            waiting += [(x, y) for x, y in pairs(part.parts, known.parts) if x is not None and y is not None]
    return fixed


def to_bytes(wrapper: Part) -> bytes:
    """The wrapper as bytes, parts in order of a walk, so that depth does not matter."""
    rows, waiting = [], [wrapper]
    while waiting:
        part = waiting.pop()
        rows.append((part.name, part.pages, part.repeated, part.texts, len(part.parts)))
        waiting += reversed(part.parts)
    return pickle.dumps(rows, protocol=pickle.HIGHEST_PROTOCOL)


def from_bytes(data: bytes) -> Part:
    root = Part("")
    waiting = [root]
    for name, pages, repeated, texts, size in pickle.loads(data):
        part = waiting.pop()
        part.name, part.pages, part.repeated, part.texts = name, pages, repeated, texts
        part.parts = [Part("") for _ in range(size)]
        waiting += reversed(part.parts)
    return root
