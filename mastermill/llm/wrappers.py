"""Wrapper induction: merge a host's DOM trees using simple tree matching (Yang, 1991)."""

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache
from itertools import groupby, repeat

import numpy as np
from xxhash import xxh3_64_intdigest

from mastermill.llm.alignment import (
    Pairs,
    max_weight_alignment,
    longest_increasing_subsequence,
)
from mastermill.llm.dom import HEADINGS, TEXT, Node

PROSE_LABEL = "#prose"
CONSTANT_SLOT_THRESHOLD = 0.6
MAIN_REGION_THRESHOLD = 0.6
MAX_LINK_DENSITY = 0.6
# Up to this many slot pairs, scoring every pair is faster than grouping by shape first.
MAX_DIRECT_MATCH_PAIRS = 256
# Matchings up to this size are numerous and cheaper to recompute than to cache.
MEMOIZATION_THRESHOLD = 8

_MatchCache = dict[tuple["Slot", "Slot"], tuple[int, Pairs]]

_PROSE_LABELS = {TEXT, "p", "li", "dd", "dt", "pre", "blockquote", *HEADINGS} - {"h1"}


@dataclass(eq=False)
class Slot:
    """A node in a layout tree, with text statistics aggregated over ``pages`` pages.

    ``value`` and ``votes`` track a majority vote on the text checksum, and ``chars`` counts
    non-link characters. Both are mergeable, so wrapper size depends on the host's layouts rather
    than its text volume.
    """

    label: str
    pages: int
    value: int
    votes: int
    chars: int
    children: list["Slot"]
    texts: list[Node] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The HTML tag name, without the CSS class."""
        return self.label.partition(".")[0]

    @property
    def usual_value(self) -> int:
        """``value`` if its votes meet the threshold (always true for a single page), else 0."""
        return self.value if self.votes >= CONSTANT_SLOT_THRESHOLD * self.pages else 0

    def walk(self) -> Iterator["Slot"]:
        """Yield this slot and its descendants in document order."""
        stack = [self]
        while stack:
            yield (slot := stack.pop())
            stack += reversed(slot.children)

    def absorb(self, other: "Slot", done: _MatchCache | None = None) -> None:
        """Merge ``other`` into this slot, merging matched children and inserting the rest."""
        self.pages += other.pages
        self.chars += other.chars
        self.votes += other.votes if other.value == self.value else -other.votes
        if self.votes < 0:
            self.value, self.votes = other.value, -self.votes
        merged, self_pos, other_pos = [], 0, 0
        done = {} if done is None else done
        for i, j in match(self, other, done)[1]:
            self.children[i].absorb(other.children[j], done)
            merged += [
                *self.children[self_pos:i],
                *other.children[other_pos:j],
                self.children[i],
            ]
            self_pos, other_pos = i + 1, j + 1
        self.children = merged + self.children[self_pos:] + other.children[other_pos:]

    def prune(self) -> None:
        """Drop single-page slots, which cannot be boilerplate. Call after merging all pages."""
        for slot in self.walk():
            slot.children = [child for child in slot.children if child.pages > 1]

    def dumps(self) -> str:
        """Serialize the wrapper to JSON."""
        return json.dumps(
            self,
            default=lambda s: [s.label, s.pages, s.value, s.votes, s.chars, s.children],
        )

    @classmethod
    def loads(cls, text: str) -> "Slot":
        """Deserialize a wrapper from the JSON produced by ``dumps``."""

        def build_slot(fields: list) -> Slot:
            return cls(*fields[:-1], [build_slot(child) for child in fields[-1]])

        return build_slot(json.loads(text))


def build_page_wrapper(node: Node, with_texts: bool = False) -> Slot:
    """Build a single page's wrapper, collapsing consecutive plain paragraphs into one slot."""
    content_nodes = [child for child in node.children if not child.is_furniture]
    children = []
    for is_prose, run in groupby(
        content_nodes, lambda child: child.label in _PROSE_LABELS
    ):
        if is_prose:
            children.append(
                _make_prose_slot(
                    [text for child in run for text in child.texts()], with_texts
                )
            )
        else:
            children += [build_page_wrapper(child, with_texts) for child in run]
    chars = sum(child.chars for child in children)
    checksum = zlib.crc32(
        b"".join(child.value.to_bytes(4) for child in children if child.value)
    )
    return Slot(node.label, 1, checksum, 1, chars, children)


def match(
    left: Slot, right: Slot, done: _MatchCache | None = None
) -> tuple[int, Pairs]:
    """Return the size and child index pairs of a top-down, order-preserving tree matching.

    Children whose label and text occur equally often on both sides are paired first as anchors.
    A maximum matching is computed between anchors, regardless of the number of children.
    ``done`` memoizes subtree matches so that traversing two trees does not recompute them.
    """
    if not left.children or not right.children:
        return 1, []
    done = {} if done is None else done
    if (left, right) in done:
        return done[left, right]
    size, pairs, left_pos, right_pos = 1, [], 0, 0
    for i, j in [*_find_anchors(left.children, right.children), (None, None)]:
        score, gap_pairs = _align_siblings(
            left.children[left_pos:i], right.children[right_pos:j], done
        )
        size += score
        pairs += [(left_pos + x, right_pos + y) for x, y in gap_pairs]
        if i is not None:
            size += _score_match(left.children[i], right.children[j], done)
            pairs.append((i, j))
            left_pos, right_pos = i + 1, j + 1
    if size > MEMOIZATION_THRESHOLD:
        done[left, right] = size, pairs
    return size, pairs


def get_block_votes(page: Slot) -> set[tuple[int, int | None]]:
    """Return ``(path_hash, block_hash)`` for each block and ``(path_hash, None)`` for each path.

    ``page`` must be built with ``with_texts=True``.
    """
    votes = set()
    for path_hash, run in _iter_paragraph_runs(page):
        votes.add((path_hash, None))
        votes.update(
            (path_hash, _hash_block(path_hash, text.text)) for text in run.texts
        )
    return votes


def main_text(
    page: Slot, wrapper: Slot, boilerplate_hashes: Collection[int] = ()
) -> str:
    """Extract the non-template text blocks of the page's main region, one per line.

    Blocks in ``boilerplate_hashes`` are also removed. These hashes are selected by a host-wide
    vote over the output of ``get_block_votes``.
    """
    alignment = _PageAlignment(page, wrapper, boilerplate_hashes)
    texts = (
        text
        for region in alignment.main_regions()
        for text in alignment.content(region)
    )
    return "\n".join(text.text for text in texts)


def _hash_block(path_hash: int, text: str) -> int:
    return xxh3_64_intdigest(text.encode(), seed=path_hash) >> 1


def _is_article_content(slot: Slot, in_story: bool) -> bool:
    """Return whether ``slot`` is an ``article``, or a headline or plain markup inside one.

    These count as content even when repeated across pages.
    """
    is_plain = slot.tag in ("h1", "header") or slot.label == slot.tag != "div"
    return slot.tag == "article" or (in_story and is_plain)


def _iter_paragraph_runs(
    parent: Slot, path_hash: int = 0, in_story: bool = False
) -> Iterator[tuple[int, Slot]]:
    """Yield (ancestor label hash, run) for each paragraph run that may contain boilerplate."""
    path_hash = _hash_block(path_hash, parent.label)
    in_story = _is_article_content(parent, in_story)
    for slot in parent.children:
        if slot.label != PROSE_LABEL:
            yield from _iter_paragraph_runs(slot, path_hash, in_story)
        elif not in_story:
            yield path_hash, slot


def _make_prose_slot(texts: list[Node], with_texts: bool) -> Slot:
    checksum = zlib.crc32("\n".join(text.text for text in texts).encode())
    chars = sum(len(text.text) - text.link_chars for text in texts)
    return Slot(PROSE_LABEL, 1, checksum, 1, chars, [], texts if with_texts else [])


def _find_anchors(left: list[Slot], right: list[Slot]) -> Pairs:
    if len(left) == len(right) == 1:
        return []
    positions = defaultdict(lambda: ([], []))
    for side, siblings in enumerate((left, right)):
        for i, slot in enumerate(siblings):
            if checksum := slot.usual_value:
                positions[slot.label, checksum][side].append(i)
    candidates = (
        zip(xs, ys, strict=True) for xs, ys in positions.values() if len(xs) == len(ys)
    )
    return longest_increasing_subsequence(
        sorted(pair for pairs in candidates for pair in pairs)
    )


def _score_match(mine: Slot, theirs: Slot, done: _MatchCache) -> int:
    """Score a slot pair, with an equal-text bonus to break ties between similar bare containers."""
    if mine.label != theirs.label:
        return 0
    if mine.label == PROSE_LABEL:
        return 1 + (mine.usual_value == theirs.usual_value != 0)
    return match(mine, theirs, done)[0]


def _align_siblings(
    left: list[Slot], right: list[Slot], done: _MatchCache
) -> tuple[int, Pairs]:
    """Return the maximum order-preserving matching of two sibling lists."""
    labels = {slot.label for slot in left} & {slot.label for slot in right}
    if not labels:
        return 0, []
    xs, ys = (
        [i for i, slot in enumerate(side) if slot.label in labels]
        for side in (left, right)
    )
    left, right = [left[x] for x in xs], [right[y] for y in ys]
    if len(left) == len(labels) and [s.label for s in left] == [s.label for s in right]:
        return sum(map(_score_match, left, right, repeat(done))), list(
            zip(xs, ys, strict=True)
        )
    if len(left) * len(right) <= MAX_DIRECT_MATCH_PAIRS:
        scores = [[_score_match(a, b, done) for b in right] for a in left]
        size, pairs = max_weight_alignment(scores, len(right))
    else:
        size, pairs = _align_by_shape(left, right, done)
    return size, [(xs[i], ys[j]) for i, j in pairs]


def _align_by_shape(
    left: list[Slot], right: list[Slot], done: _MatchCache
) -> tuple[int, Pairs]:
    """Align two sibling lists by scoring one representative per subtree shape.

    Subtrees that differ only in text absent from the other side score the same and share a shape.
    A common prefix of shapes is paired directly, since no other pairing can score higher.
    """
    checksums = [
        {slot.usual_value for root in side for slot in root.walk()}
        for side in (left, right)
    ]
    shared_checksums = checksums[0] & checksums[1]
    shape_ids = {}

    def get_shape_id(slot: Slot) -> int:
        checksum = slot.usual_value if slot.value in shared_checksums else 0
        return shape_ids.setdefault(
            (slot.label, checksum, *map(get_shape_id, slot.children)), len(shape_ids)
        )

    left_ids = list(map(get_shape_id, left))
    right_ids = list(map(get_shape_id, right))
    slot_by_shape = dict(zip(left_ids + right_ids, left + right, strict=True))
    min_length = min(len(left), len(right))
    start = next(
        (i for i in range(min_length) if left_ids[i] != right_ids[i]), min_length
    )
    candidate_ids, columns = np.unique(
        np.array(right_ids[start:], int), return_inverse=True
    )

    @lru_cache
    def score_shape(shape_id: int) -> np.ndarray:
        scores = [
            _score_match(slot_by_shape[shape_id], slot_by_shape[n], done)
            for n in candidate_ids
        ]
        return np.array(scores, int)[columns]

    size, pairs = max_weight_alignment(map(score_shape, left_ids[start:]), len(columns))
    size += sum(map(_score_match, left[:start], right[:start], repeat(done)))
    return size, [(i, i) for i in range(start)] + [
        (start + i, start + j) for i, j in pairs
    ]


class _PageAlignment:
    """A page-to-wrapper alignment that tracks template slots and the mean size of the others."""

    def __init__(
        self, page: Slot, wrapper: Slot, boilerplate_hashes: Collection[int]
    ) -> None:
        self._template: set[Slot | Node] = set()
        self._usual_chars: dict[Slot, float] = {}
        self._weights: dict[Slot, float] = {}
        self._lengths: dict[Slot, int] = {}
        self._headlines: dict[Slot, Slot | None] = {}
        self._matches: _MatchCache = {}
        self._align(page, wrapper, in_story=False)
        self._body = replace(
            page, children=[slot for slot in page.children if slot.tag != "header"]
        )
        self._measure(self._body)
        if boilerplate_hashes:
            self._mark_notices(page, boilerplate_hashes)
            self._measure(self._body)
        if not self._weights[self._body]:
            self._template.clear()  # The host's pages are duplicates, so no template is inferred.
            self._measure(self._body)

    def main_regions(self) -> list[Slot]:
        """Return the ``article``, or else the containers with most of the non-template text.

        The page's headline is prepended if the selected regions do not contain one.
        """
        region = self._body
        for tag in ("main", "article"):
            tagged = [slot for slot in region.walk() if slot.tag == tag]
            text_heavy = [
                slot
                for slot in tagged
                if self._weights[slot] > self._weights[region] / 3
            ]
            with_headline = list(filter(self._headlines.get, tagged))
            region = max(
                with_headline or text_heavy, key=self._weights.get, default=region
            )
        regions = [region] if region.tag == "article" else self._narrowed(region)
        if any(map(self._headlines.get, regions)):
            return regions
        headline = self._headlines[self._body]
        return [headline, *regions] if headline else regions

    def content(self, region: Slot) -> Iterator[Node]:
        """Yield the non-template text blocks of ``region``, skipping link lists."""
        for slot in region.children:
            if slot.label != PROSE_LABEL:
                yield from () if self._is_menu(slot) else self.content(slot)
            elif slot not in self._template:
                yield from (text for text in slot.texts if text not in self._template)

    def _align(self, page: Slot, wrapper: Slot, in_story: bool) -> None:
        is_constant = wrapper.pages > 1 and page.value == wrapper.usual_value
        if page.label == PROSE_LABEL and is_constant and not in_story:
            self._template.add(page)
        self._usual_chars[page] = wrapper.chars / wrapper.pages
        in_story = _is_article_content(page, in_story)
        for i, j in match(page, wrapper, self._matches)[1]:
            self._align(page.children[i], wrapper.children[j], in_story)

    def _mark_notices(self, page: Slot, boilerplate_hashes: Collection[int]) -> None:
        """Add the boilerplate blocks within paragraph runs to the template.

        Single-block runs that share a path with other runs, as in a table, are left to the tree
        alignment. A mostly boilerplate run on a page with no headline of its own is treated as a
        near-duplicate and kept intact.
        """
        runs = list(_iter_paragraph_runs(page))
        path_counts = Counter(path_hash for path_hash, _ in runs)
        for path_hash, run in runs:
            if len(run.texts) == 1 and path_counts[path_hash] > 1:
                continue
            boilerplate = [
                text
                for text in run.texts
                if _hash_block(path_hash, text.text) in boilerplate_hashes
            ]
            length = sum(len(text.text) for text in boilerplate)
            if self._headlines[self._body] or 2 * length <= self._lengths.get(run, 0):
                self._template.update(
                    boilerplate if len(boilerplate) < len(run.texts) else [run]
                )

    def _measure(self, slot: Slot) -> None:
        """Recursively record each slot's weight, text length and first non-template headline.

        The weight is the mean non-template text length across the host's pages, excluding
        headlines.
        """
        weight = 0.0
        length = sum(len(text.text) for text in slot.texts)
        headline = None
        if slot.label == PROSE_LABEL and slot not in self._template:
            weight = self._usual_chars.get(slot, slot.chars)
            if template_chars := sum(
                len(t.text) - t.link_chars for t in slot.texts if t in self._template
            ):
                weight = (
                    weight if weight > template_chars else slot.chars
                ) - template_chars
        for child in slot.children:
            self._measure(child)
            weight += self._weights[child] * (child.tag != "h1")
            length += self._lengths[child]
            headline = headline or self._headlines[child]
        self._weights[slot], self._lengths[slot] = weight, length
        self._headlines[slot] = slot if slot.tag == "h1" and weight else headline

    def _is_menu(self, slot: Slot) -> bool:
        if slot.tag in HEADINGS or slot.tag == "p":
            return False
        return slot.chars < (1 - MAX_LINK_DENSITY) * self._lengths[slot]

    def _narrowed(self, region: Slot) -> list[Slot]:
        """Descend into the container with a headline and enough text, or else the dominant one.

        If its siblings have the same tag and class, stop and return them together.
        """
        total_weight = self._weights[region]
        containers = [
            slot
            for slot in region.children
            if slot.tag not in {PROSE_LABEL, "h1", *_PROSE_LABELS}
        ]
        candidates = [
            slot
            for slot in containers
            if self._headlines[slot] and self._weights[slot] > total_weight / 10
        ]
        if not candidates and not any(
            s.label == PROSE_LABEL and self._weights[s] for s in region.children
        ):
            candidates = [
                slot
                for slot in containers
                if self._weights[slot] > MAIN_REGION_THRESHOLD * total_weight
            ]
        if not candidates:
            return [region]
        best = max(candidates, key=self._weights.get)
        same_class_slots = [
            slot for slot in containers if slot.label == best.label != best.tag
        ]
        return same_class_slots if len(same_class_slots) > 1 else self._narrowed(best)
