"""Wrapper induction: infer a union-free regular expression from pages that share a template.

See Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). A wrapper is initialised from one page and aligned
with each subsequent page. Text mismatches become text slots. Tag mismatches become repeated groups
if the sequence repeats, and optional groups otherwise.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

from patronage.llm.markup import TEXT, Token

# Maximum number of elements in a repeated group, and the alignment lookahead on a mismatch.
MAX_PERIOD = 4
LOOKAHEAD = 16
# Minimum share and count of the pages filling a slot that must contain a text for it to be template text.
TEMPLATE_SHARE = 0.9
MIN_TEMPLATE_PAGES = 4


@dataclass(eq=False)
class Node:
    """An element or text node of a page, with a reference to the wrapper part it matched."""

    tag: str
    label: str
    parent: "Node | None" = None
    furniture: str = ""
    text: str = ""
    linked: int = 0
    children: list["Node"] = field(default_factory=list)
    match: "Wrapper | None" = None

    @classmethod
    def from_tokens(cls, tokens: list[Token]) -> "Node":
        """Build a tree from a balanced token stream."""
        root = current = cls("body", "body")
        for token in tokens:
            if token is None:
                current = current.parent
            elif len(token) == 2:
                current.children.append(
                    cls(TEXT, TEXT, current, text=token[0], linked=token[1])
                )
            else:
                tag, name, boilerplate = token
                current.children.append(
                    cls(tag, f"{tag}.{name}" if name else tag, current, boilerplate)
                )
                current = current.children[-1]
        return root

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.children[::-1]


@dataclass(eq=False)
class Group:
    """Adjacent wrapper parts that are optional or repeated as a unit."""

    labels: tuple[str, ...]
    parts: list["Wrapper"]
    optional: bool
    repeated: bool = False

    def __str__(self) -> str:
        inner = "".join(
            f"({part})+" if part.repeated else str(part) for part in self.parts
        )
        quantifier = (
            ("*" if self.optional else "+") if self.repeated else "?" * self.optional
        )
        return f"({inner}){quantifier}" if quantifier else inner


class Wrapper:
    """The pattern for one element, or a text slot with its observed values."""

    def __init__(self, label: str = "body"):
        self.label = label
        self.groups: list[Group] = []
        self.repeated = False
        self.uses = 0
        self._pages: dict[int, set[bytes]] = {}
        self._values: Counter[bytes] = Counter()
        self._only_text: str | None = None

    def __str__(self) -> str:
        if self.label == TEXT:
            return TEXT if self._only_text is None else repr(self._only_text)
        return f"<{self.label}>{''.join(map(str, self.groups))}</>"

    def is_template(self, text: str) -> bool:
        """Return whether `text` appears in this slot on enough pages to count as template text."""
        return self._values[fingerprint(text)] >= max(
            MIN_TEMPLATE_PAGES, TEMPLATE_SHARE * len(self._pages)
        )

    def absorb(self, node: Node, page_id: int) -> None:
        """Generalise the wrapper to also match `node`. Duplicate pages share a `page_id`."""
        node.match = self
        self.uses += 1
        if node.tag == TEXT:
            seen_hashes = self._pages.setdefault(page_id, set())
            text_hash = fingerprint(node.text)
            self._values[text_hash] += text_hash not in seen_hashes
            seen_hashes.add(text_hash)
            self._only_text = node.text if len(self._values) == 1 else None
            return
        sibling_groups = list(
            _group_sibling_runs(node.children, {group.labels for group in self.groups})
        )
        for group, (_, runs) in zip(
            self._align([labels for labels, _ in sibling_groups]), sibling_groups
        ):
            group.repeated |= len(runs) > len(group.parts)
            for index, run in enumerate(runs):
                part = group.parts[index % len(group.parts)]
                part.repeated |= len(run) > 1
                for child in run:
                    part.absorb(child, page_id)

    def _align(self, page_labels: list[tuple[str, ...]]) -> list[Group]:
        """Match or create a group for each label sequence. On a mismatch, skip ahead on the side with the nearer match."""
        known_labels = [group.labels for group in self.groups]
        merged, matched, cursor = [], [], 0
        for index, labels in enumerate(page_labels):
            lookahead = known_labels[cursor : cursor + LOOKAHEAD]
            if (
                labels in lookahead
                and known_labels[cursor]
                not in page_labels[index + 1 : index + lookahead.index(labels)]
            ):
                consumed = lookahead.index(labels) + 1
                merged += self.groups[cursor : cursor + consumed]
                cursor += consumed
            else:
                merged.append(
                    Group(
                        labels,
                        [Wrapper(label) for label in labels],
                        optional=self.uses > 1,
                    )
                )
            matched.append(merged[-1])
        self.groups = merged + self.groups[cursor:]
        for group in set(self.groups).difference(matched):
            group.optional = True
        return matched


def fingerprint(text: str) -> bytes:
    """Return a 128-bit hash for comparing texts without storing them."""
    return hashlib.blake2b(text.encode(errors="surrogatepass"), digest_size=16).digest()


def _group_sibling_runs(
    nodes: list[Node], known_labels: set[tuple[str, ...]]
) -> Iterator[tuple[tuple[str, ...], list[list[Node]]]]:
    """Split siblings into same-label runs, then group runs whose labels repeat or match a known group."""
    runs = [list(run) for _, run in groupby(nodes, lambda node: node.label)]
    labels = tuple(run[0].label for run in runs)
    start = 0
    while start < len(runs):
        pattern = labels[start : start + 1]
        for period in range(2, min(MAX_PERIOD, len(runs) - start) + 1):
            candidate = labels[start : start + period]
            if (
                candidate in known_labels
                or candidate == labels[start + period : start + 2 * period]
            ):
                pattern = candidate
                break
        end = start + len(pattern)
        while labels[end : end + len(pattern)] == pattern:
            end += len(pattern)
        yield pattern, runs[start:end]
        start = end
