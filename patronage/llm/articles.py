"""Article extraction from pages aligned with their wrapper (the inferred site template).

Wrapper nodes are classified using statistics across all pages: article slots hold long text that
varies between pages, menus hold links, and boilerplate notices never change.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

from patronage.llm.markup import BOILERPLATE_TAGS, PROSE_TAGS, TEXT, Token
from patronage.llm.wrappers import Node, Wrapper, fingerprint

MAX_LINK_DENSITY = 0.7


def infer_wrapper(token_streams: list[list[Token]]) -> tuple[Wrapper, list[Node]]:
    """Infer a wrapper from pages of one host. Return it and the pages, with each node matched to a wrapper node."""
    wrapper = Wrapper()
    return wrapper, list(_merge_pages(wrapper, token_streams))


def extract_article_blocks(token_streams: list[list[Token]]) -> list[list[str]]:
    """Extract each page's article blocks in document order. The pages should come from the same host."""
    _, pages = infer_wrapper(token_streams)
    for page in pages:
        _unmark_content_containers(page)
    stats = _WrapperStats(pages)
    return [stats.article(page) for page in pages]


def iter_article_blocks(
    read_pages: Callable[[], Iterable[list[Token]]],
) -> Iterator[list[str]]:
    """Stream the results of `extract_article_blocks`, holding one parsed page in memory at a time.

    `read_pages` is called three times and must return the same pages each time.
    """
    matches = [
        [node.match for node in page.walk()]
        for page in _merge_pages(Wrapper(), read_pages())
    ]

    def iter_aligned_pages() -> Iterator[Node]:
        for page, wrapper_nodes in zip(map(Node.from_tokens, read_pages()), matches):
            for node, wrapper_node in zip(page.walk(), wrapper_nodes):
                node.match = wrapper_node
            _unmark_content_containers(page)
            yield page

    return map(_WrapperStats(iter_aligned_pages()).article, iter_aligned_pages())


def _merge_pages(
    wrapper: Wrapper, token_streams: Iterable[list[Token]]
) -> Iterator[Node]:
    page_ids = {}
    for page in map(Node.from_tokens, token_streams):
        content_hash = fingerprint("\n".join(node.text for node in page.walk()))
        wrapper.absorb(page, page_ids.setdefault(content_hash, len(page_ids)))
        yield page


class _WrapperStats:
    """Character counts of text, link text and non-template prose per wrapper node, aggregated across pages."""

    def __init__(self, pages: Iterable[Node]):
        self._characters = Counter()
        self._linked = Counter()
        self._own_prose = Counter()
        self._all_prose = Counter()
        for block in (
            node for page in pages for node in _content(page) if node.tag == TEXT
        ):
            self._characters[block.match] += len(block.text)
            self._linked[block.match] += block.linked
            prose_score = (len(block.text) - block.linked) * (
                0.01 if block.match.is_template(block.text) else 1
            )
            self._own_prose[_find_container(block).match] += prose_score
            for ancestor in _ancestors(block):
                self._all_prose[ancestor.match] += prose_score

    def article(self, page: Node) -> list[str]:
        """Return the article's text blocks, excluding link lists and template text.

        Template text is kept if it makes up at least half of the article, because that indicates
        a duplicate of the article at another URL.
        """
        blocks = [
            block
            for block in self._region(page)
            if block.parent.tag == "h1" or not self._is_menu(block.match)
        ]
        non_template = [
            block for block in blocks if not block.match.is_template(block.text)
        ]
        return [
            block.text
            for block in (
                non_template
                if 2 * _text_length(non_template) > _text_length(blocks)
                else blocks
            )
        ]

    def _is_menu(self, slot: Wrapper) -> bool:
        return self._linked[slot] > MAX_LINK_DENSITY * self._characters[slot]

    def _region(self, page: Node) -> list[Node]:
        """Return the blocks from the title to the end of the element whose wrapper node has the most prose."""
        content = list(_content(page))
        scope = list(
            _content(next((node for node in content if node.tag == "main"), page))
        )
        if articles := [node for node in scope if node.tag == "article"]:
            body = max(
                articles,
                key=lambda node: (
                    _contains_tag(node, "h1"),
                    self._mean(self._all_prose, node),
                ),
            )
        else:
            body = max(scope, key=lambda node: self._mean(self._own_prose, node))
        if body.match.repeated and not _contains_tag(body, "h1"):
            sections = [
                node for node in body.parent.children if node.match is body.match
            ]
        else:
            sections = [body]
        body_nodes = {node for section in sections for node in section.walk()}
        blocks = [node for node in content if node.tag == TEXT]
        body_indices = [i for i, block in enumerate(blocks) if block in body_nodes]
        if not body_indices:
            return []
        title_indices = [
            i
            for i, block in enumerate(blocks[: body_indices[0]])
            if block.parent.tag == "h1"
        ]
        return blocks[
            (
                title_indices[-1]
                if title_indices and not _contains_tag(body, "h1")
                else body_indices[0]
            ) : body_indices[-1]
            + 1
        ]

    @staticmethod
    def _mean(prose_scores: Counter, node: Node) -> float:
        return prose_scores[node.match] / node.match.uses


def _text_length(nodes: list[Node] | Iterator[Node]) -> int:
    return sum(len(node.text) for node in nodes)


def _contains_tag(node: Node, tag: str) -> bool:
    return any(descendant.tag == tag for descendant in node.walk())


def _ancestors(node: Node) -> Iterator[Node]:
    while node := node.parent:
        yield node


def _find_container(block: Node) -> Node:
    """Return the block's nearest ancestor that is neither a prose element nor a repeated single-child element."""
    return next(
        node
        for node in _ancestors(block)
        if node.tag not in PROSE_TAGS
        and not (node.match.repeated and len(node.children) == 1)
    )


def _content(root: Node) -> Iterator[Node]:
    """Yield non-boilerplate nodes in document order. Only the title is kept from an article's header."""
    stack = [root]
    while stack:
        node = stack.pop()
        if not node.furniture:
            yield node
            stack += node.children[::-1]
        elif node.furniture == "header" and any(
            ancestor.tag in ("article", "main") for ancestor in _ancestors(node)
        ):
            stack += [
                descendant
                for descendant in node.walk()
                if descendant.tag in ("h1", "h2")
            ][:1]


def _unmark_content_containers(page: Node) -> None:
    """Clear the boilerplate marker on forms and containers (e.g. "sidebar-layout") that hold the main content."""
    page_length = _text_length(page.walk())
    for node in page.walk():
        if node.furniture and (node.tag == "form" or node.tag not in BOILERPLATE_TAGS):
            if _contains_tag(node, "main") or (
                _contains_tag(node, "h1")
                and 2 * _text_length(node.walk()) > page_length
            ):
                node.furniture = ""
