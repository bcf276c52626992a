"""Main-text extraction from one HTML page with the standard-library parser.

A small element tree is built with ``html.parser`` (entities decoded, unclosed tags
closed at the end, so cut-off pages parse as far as they go) and the body is taken
from the first location of a fixed cascade that yields text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Class-name fragments of content containers, tried in this order.
CONTENT_CLASSES = ("article-content", "post-content", "entry-content", "content-body",
                   "article-body", "story-body", "story-content", "main-content")
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
MIN_PARAGRAPH = 40


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag, self.attrs, self.children = tag, attrs, []

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self):
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, Node):
                yield node
                stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, {k: (v or "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _collapse(text: str) -> str:
    return re.sub(r"\s+", " ", text).strip()


def _first(root: Node, pred):
    return next((n for n in root.iter() if pred(n)), None)


def extract(html: str) -> tuple[str, str]:
    """(title, body) of a page by the cascade article > content class > main > p > body."""
    root = parse(html)
    title_node = _first(root, lambda n: n.tag == "title")
    title = title_node.text().strip() if title_node else ""
    article = _first(root, lambda n: n.tag == "article")
    if article is not None:
        return title, _collapse(article.text())
    for name in CONTENT_CLASSES:
        node = _first(root, lambda n: name in n.attrs.get("class", "").lower())
        if node is not None:
            return title, _collapse(node.text())
    main = _first(root, lambda n: n.tag == "main")
    if main is not None:
        return title, _collapse(main.text())
    paragraphs = [t for t in (p.text().strip() for p in root.iter() if p.tag == "p")
                  if len(t) > MIN_PARAGRAPH]
    if paragraphs:
        return title, "\n\n".join(paragraphs)
    body = _first(root, lambda n: n.tag == "body")
    if body is not None:
        return title, _collapse(body.text())
    return title, ""
