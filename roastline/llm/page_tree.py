"""Web pages as trees of text blocks, and the alignment of two such trees.

Only block elements are nodes; markup inside a line belongs to the block's text. Neighbouring
nodes of the same build, like the paragraphs of an article or the entries of a list, are one
node that holds all their texts, so a tree stays small however long the page is.
"""

from __future__ import annotations

import html
import json
import re
from dataclasses import dataclass, field

import xxhash

DEPTH = 100  # elements nested deeper count as part of their ancestor on this level

_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<>]*+"|'[^'<>]*+'|"[^"]{0,2000}+"|'[^']{0,2000}+')*+"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/<>]*+)({_ATTRIBUTES}|[^<>]*+)>|<[!?][^<>]*+>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'<>]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]++)))?""")
_WORD = re.compile(r"[a-z]+")

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split())
# Elements whose inside is not text of the page.
UNSHOWN = frozenset("script style title textarea template iframe noembed noframes noscript select button svg math "
                    "object audio video canvas".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What an opening element ends, up to the element that may hold both.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "body": ({"head"}, {"html"})}
# Elements, roles and words in class names or IDs that name what surrounds an article.
ASIDE = frozenset("nav menu aside footer form dialog search head".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())


@dataclass
class Node:
    label: str
    aside: bool = False                              # by its markup, beside the page's content
    children: list[Node] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)  # of a leaf: the numbers of its texts
    build: int = 0                                   # equal for trees with the same labels
    article: bool = False                            # part of an article element

    def size(self) -> int:
        return 1 + sum([child.size() for child in self.children])

    def leaves(self) -> list[Node]:
        found, open_nodes = [], [self]
        while open_nodes:
            node = open_nodes.pop()
            if node.children:
                open_nodes.extend(reversed(node.children))
            else:
                found.append(node)
        return found


def _label(name: str, attributes: str, inside: Node) -> tuple[str, bool]:
    """An element's name with its first class, and whether it surrounds the article."""
    aside = inside.aside or name in ASIDE
    if name == "header":  # that of an article holds its title
        aside = inside.aside or not inside.article and not inside.label.startswith("main")
    named = ""
    if attributes and name not in ("html", "body"):
        for kind, double, single, bare in _ATTRIBUTE.findall(attributes):
            kind, value = kind.lower(), (double or single or bare).lower()
            if kind == "hidden":
                aside = True
            elif kind == "role":
                aside |= value.strip() in ASIDE_ROLES
            elif kind in ("class", "id"):
                aside |= not ASIDE_WORDS.isdisjoint(_WORD.findall(value))
                if kind == "class" and value.strip():
                    named = "." + value.split(None, 1)[0]
    return name + named, aside


def parse(page: str | None) -> tuple[Node, list[str]]:
    """The page's tree and its texts in order, white space made single and references decoded.

    Unclosed elements end where the next of their kind begins, as in a browser.
    """
    root = Node("#page")
    texts: list[str] = []
    stack, names, line = [root], ["#page"], []
    page, at = page or "", 0

    def end_line() -> None:
        text = "".join(line)
        line.clear()
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            stack[-1].children.append(leaf := Node(
                "#text", stack[-1].aside, blocks=[len(texts)], article=stack[-1].article))
            texts.append(text)
            _finish(stack[-1], leaf)

    def close(count: int) -> None:
        for _ in range(count):
            node = stack.pop()
            names.pop()
            _finish(stack[-1], node)

    skipped = 0  # elements too deep to be nodes
    while found := _MARKUP.search(page, at):
        if found.start() > at:
            line.append(page[at:found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if name in UNSHOWN:
            if not found[1] and not (found[3] or "").endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif name == "br":
            line.append(" ")
        elif name in BLOCKS:
            end_line()
            if found[1]:
                if skipped:
                    skipped -= 1
                elif name in names:
                    close(len(names) - 1 - _last(names, name))
                    close(1)
                continue
            ended, holders = ENDS.get(name, (frozenset(), frozenset()))
            for back in range(len(names) - 1, 0, -1):
                if names[back] in holders:
                    break
                if names[back] in ended or names[back] == "p" and back == len(names) - 1:
                    close(len(names) - back)
                    if not ended:
                        break
            if name in EMPTY:
                continue
            if len(stack) > DEPTH:
                skipped += 1
                continue
            label, aside = _label(name, found[3], stack[-1])
            stack[-1].children.append(node := Node(
                label, aside, article=name == "article" or stack[-1].article))
            stack.append(node)
            names.append(name)
    line.append(page[at:])
    end_line()
    close(len(stack) - 1)
    root.build = _build(root)
    return root, texts


def _last(names: list[str], name: str) -> int:
    return len(names) - 1 - names[::-1].index(name)


def text_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _build(node: Node) -> int:
    return text_hash(f"{node.label} {node.aside} " + " ".join([str(child.build) for child in node.children]))


def outline(node: Node) -> str:
    """The tree without its texts, as JSON."""
    def plain(node: Node) -> list:
        return [node.label, node.aside, *map(plain, node.children)]
    return json.dumps(plain(node), ensure_ascii=False, separators=(",", ":"))


def from_outline(text: str) -> Node:
    def node(label: str, aside: bool, *children: list) -> Node:
        made = Node(label, aside, [node(*child) for child in children])
        made.build = _build(made)
        return made
    return node(*json.loads(text))


def _finish(parent: Node, node: Node) -> None:
    """Give a node that is complete its build, and join it with the one before if they are alike."""
    if not node.children and not node.blocks:
        parent.children.pop()
        return
    if len(node.children) == 1 and node.children[0].label == "#text":
        node.blocks, node.children = node.children[0].blocks, []
    node.build = _build(node)
    if len(parent.children) > 1 and parent.children[-2].build == node.build:
        parent.children.pop()
        for kept, more in zip(parent.children[-1].leaves(), node.leaves()):
            kept.blocks += more.blocks


def aligned(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most nodes that two trees share in order, and the leaves among them.

    Nodes match if their labels do and their parents match.
    """
    if a.label != b.label:
        return 0, []
    if a.build == b.build:
        return a.size(), list(zip(a.leaves(), b.leaves()))
    if not a.children and not b.children:
        return 1, [(a, b)]
    table = [[aligned(x, y) for y in b.children] for x in a.children]
    best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, row in enumerate(table):
        for j, (shared, _) in enumerate(row):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + shared)
    pairs, i, j = [], len(a.children), len(b.children)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs = table[i][j][1] + pairs
    return best[-1][-1] + 1, pairs
