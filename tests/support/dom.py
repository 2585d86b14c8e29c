"""A minimal DOM built on the standard library's HTML parser, used as a reference for lodgebook's own parser."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_ELEMENTS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)


@dataclass
class Element:
    tag: str
    attributes: dict[str, str]
    content: list[Element | str] = field(default_factory=list)

    @property
    def classes(self) -> set[str]:
        return {
            name.decode() for name in self.attributes.get("class", "").encode().split()
        }

    def descendants(self) -> Iterator[Element]:
        for child in self.content:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def all_text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.all_text()
            for child in self.content
        )

    def select(self, selector: str) -> list[Element]:
        tag, _, css_class = selector.partition(".")
        return [
            node
            for node in self.descendants()
            if node.tag == tag and (not css_class or css_class in node.classes)
        ]

    def text(self, selector: str, index: int = 0) -> str | None:
        matches = self.select(selector)
        return matches[index].all_text() if index < len(matches) else None

    def attribute(self, selector: str, name: str) -> str | None:
        matches = self.select(selector)
        return matches[0].attributes.get(name) if matches else None


class _DomBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open[-1].content.append(element)
        if tag not in VOID_ELEMENTS:
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].content.append(data)


def parse(html: str | None) -> Element:
    builder = _DomBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]
