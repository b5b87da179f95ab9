"""Tokenize HTML into tags and text runs, each labelled with the token kind used for scoring."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

# Tags grouped by structural role. Unlisted tags are inline and don't end a block.
_TAG_GROUPS = {
    "paragraph": "p br hr blockquote pre figure figcaption h1 h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol li dl dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "division": "html head body main article section div center address details summary fieldset "
    "header footer nav aside form menu dialog",
    "link": "a",
}
_GROUP_BY_TAG = {
    name: group for group, names in _TAG_GROUPS.items() for name in names.split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TAGS_CLOSED_BY_SIBLING = {"li", "dt", "dd", "td", "th", "tr", "option", "a"}

# Tags and class/id/role keywords that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "nav aside header footer form menu dialog button select template svg object".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu topbar toolbar breadcrumb breadcrumbs pagination pager
    masthead header foot footer contentinfo copyright
    side aside sidebar complementary widget related recommended share sharing social
    newsletter subscribe signup cookie cookies consent gdpr notice popup modal dialog
    comment comments reply replies disqus""".split()
)
_CONTENT_LABEL_PATTERN = re.compile(
    r"(article|entry|post|story)[-_]*(body|content|text)"
)
# A label like "has-sidebar" or "tag-social" describes the page, not the element.
_DESCRIPTIVE_LABEL_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|and|tag|category)[-_]"
)

ZONES = ("inside", "outside", "unmarked")
# A token's kind is one of these, followed by its zone.
BASE_TOKEN_KINDS = (
    *[f"word {context}" for context in (*_TAG_GROUPS, "title")],
    *[f"tag {group}" for group in (*_TAG_GROUPS, "inline", "furniture", "break")],
)
_PROSE_TAG_KINDS = {"tag paragraph", "tag list", "tag table", "tag inline"}


class Token(NamedTuple):
    """A tag or a run of `text`. Text runs are weighted by their word count, `words`."""

    kind: str
    text: str = ""
    words: int = 0
    ends_block: bool = False


def _split_markup(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield (preceding text, markup match) pairs, ending with (trailing text, None)."""
    position = 0
    for markup in _MARKUP_PATTERN.finditer(page):
        yield page[position : markup.start()], markup
        position = markup.end()
    yield page[position:], None


def _classify_element(name: str, attributes: str, in_content: bool) -> str | None:
    """Classify an element as "furniture" (boilerplate), "content" or None from its tag and attributes."""
    labels = []
    if attributes and name not in ("html", "body", "main"):
        values = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if "hidden" in values or "display:none" in values.get("style", "").replace(
            " ", ""
        ):
            return "furniture"
        # Ignore heading and paragraph ids, which usually just repeat the element's text.
        keys = ("class", "role", "itemprop") + ("id",) * (
            _GROUP_BY_TAG.get(name) != "paragraph"
        )
        labels = " ".join(values.get(key, "") for key in keys).split()
    label_text = " ".join(
        label for label in labels if not _DESCRIPTIVE_LABEL_PATTERN.search(label)
    )
    keywords = {
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label_text)
    } & _BOILERPLATE_KEYWORDS
    if (keywords | ({name} & _BOILERPLATE_TAGS)) - (
        {"header"} if in_content else set()
    ):
        return "furniture"
    if name == "article" or any(
        _CONTENT_LABEL_PATTERN.fullmatch(label.lower()) for label in labels
    ):
        return "content"
    return None


class _OpenElementStack:
    """Stack of elements open at the current parse position. Infers omitted end tags."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, str | None, str]] = [("", None, "division")]
        self.names = Counter()
        self.roles = Counter()
        self.contents = 0

    def open(self, name: str, attributes: str) -> None:
        group, (parent, _, block_group) = (
            _GROUP_BY_TAG.get(name, "inline"),
            self.stack[-1],
        )
        is_block = group not in ("inline", "link")
        if name == parent and name in _TAGS_CLOSED_BY_SIBLING:
            self.close(name)
        elif is_block and name != "br":
            self.close("p")
        if name in _VOID_TAGS or attributes.endswith("/") and name not in _GROUP_BY_TAG:
            return
        if self.roles["furniture"] and name in ("main", "h1"):
            self._unmark_wrappers(everything=name == "main")
        role = _classify_element(name, attributes, self.roles["content"] > 0)
        self.contents += role == "content" and not self.roles["content"]
        self.stack.append((name, role, group if is_block else block_group))
        self.names[name] += 1
        self.roles[role] += 1

    def _unmark_wrappers(self, everything: bool) -> None:
        """Clear the boilerplate role from ancestors that turn out to be layout wrappers.

        Applies to all ancestors of `main`, forms around an `h1`, and divs around a content element's `h1`.
        """
        wrappers = ("form", "div") if self.roles["content"] else ("form",)
        for depth, (name, role, block_group) in enumerate(self.stack):
            if role == "furniture" and (everything or name in wrappers):
                self.stack[depth] = (name, None, block_group)
                self.roles[role] -= 1

    def close(self, name: str) -> None:
        target_count = self.names[name] - 1
        while 0 <= target_count < self.names[name]:
            closed_tag, role, _ = self.stack.pop()
            self.names[closed_tag] -= 1
            self.roles[role] -= 1

    @property
    def setting(self) -> str:
        return (
            "title"
            if self.names["h1"]
            else "link" if self.names["a"] else self.stack[-1][2]
        )

    @property
    def place(self) -> tuple[int, bool]:
        """The id of the outermost open content element (0 if none), and whether `main` is open."""
        return self.contents if self.roles["content"] else 0, self.names["main"] > 0


def _iter_tokens_with_context(page: str) -> Iterator[tuple[tuple[int, bool], Token]]:
    elements = _OpenElementStack()
    for text, markup in _split_markup(page):
        in_boilerplate = elements.roles["furniture"]
        location = elements.place
        if text and not in_boilerplate:
            text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            yield location, Token(f"word {elements.setting}", text, len(text.split()))
        if markup and markup["name"]:
            name = markup["name"].lower()
            if markup["end"]:
                elements.close(name)
            else:
                elements.open(name, markup["attributes"])
            if not in_boilerplate:
                group = _GROUP_BY_TAG.get(name, "inline")
                kind = (
                    "tag furniture" if elements.roles["furniture"] else f"tag {group}"
                )
                yield min(location, elements.place), Token(
                    kind, ends_block=group not in ("inline", "link")
                )


def _assign_zones(
    located_tokens: list[tuple[tuple[int, bool], Token]],
) -> Iterator[str]:
    """Label each token as inside, outside or unmarked relative to the page's declared article.

    The article is the content element with the most words, preferring those with a title. If it has
    none, a title directly before it is included. Without an article, tokens outside a `main` element
    are labelled outside and the rest stay unmarked.
    """
    text_tokens = [
        (i, content_id, token)
        for i, ((content_id, _), token) in enumerate(located_tokens)
        if token.words
    ]
    word_counts = Counter()
    titled_ids = {
        content_id for _, content_id, token in text_tokens if token.kind == "word title"
    }
    for _, content_id, token in text_tokens:
        word_counts[content_id] += token.words
    if not (
        article_id := max(
            word_counts.keys() - {0},
            key=lambda cid: (cid in titled_ids, word_counts[cid], -cid),
            default=0,
        )
    ):
        has_main = any(in_main for (_, in_main), _ in located_tokens)
        return (
            "unmarked" if in_main == has_main else "outside"
            for (_, in_main), _ in located_tokens
        )
    article_indices = [
        i
        for i, (_, content_id, _) in enumerate(text_tokens)
        if content_id == article_id
    ]
    first, last = article_indices[0], article_indices[-1]
    first -= (
        article_id not in titled_ids
        and first > 0
        and text_tokens[first - 1][2].kind == "word title"
    )
    return (
        "inside" if text_tokens[first][0] <= i <= text_tokens[last][0] else "outside"
        for i in range(len(located_tokens))
    )


def _is_prose_markup(token: Token, zone: str) -> bool:
    return (
        token.kind != "tag link" if zone == "inside" else token.kind in _PROSE_TAG_KINDS
    )


def tokenize_html(page: str) -> list[Token]:
    """Return the page's tokens in order, skipping scripts, styles, comments and marked boilerplate.

    Each boilerplate element collapses to a single tag. Tags between two words become breaks if they
    only structure or style prose. Each kind ends with the token's zone, e.g. "tag link unmarked".
    """
    located_tokens = list(_iter_tokens_with_context(page))
    tokens = []
    zoned_tokens = zip(
        (token for _, token in located_tokens), _assign_zones(located_tokens)
    )
    for run in (
        list(run) for _, run in groupby(zoned_tokens, lambda pair: pair[0].words > 0)
    ):
        is_break = all(
            token.text or _is_prose_markup(token, zone) for token, zone in run
        )
        for (kind, text, *rest), zone in run:
            tokens.append(
                Token(
                    f"{'tag break' if is_break and not text else kind} {zone}",
                    text,
                    *rest,
                )
            )
    return tokens
