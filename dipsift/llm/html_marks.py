"""Detect hidden and boilerplate HTML elements from their tags and attributes.

Boilerplate is anything that surrounds or interrupts the article, such as a menu or reader comments.
"""

import re

Attributes = dict[str, str]

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Words in element names that indicate adverts and other boilerplate.
_ADVERT_WORDS = frozenset(
    "ad adbox ads adsbygoogle adslot adunit advert advertisement advertising adverts promo sponsor "
    "sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary "
    "consent contentinfo cookie cookies dialog footer masthead menu menubar modal nav navbar "
    "navigation newsletter notice pagination popup related replies reply share sharing sidebar "
    "social subscribe toolbar topbar widget".split()
)

# Names that describe a page's layout or topic, such as has-sidebar or tag-cookies.
_DESCRIPTIVE_NAME = re.compile(r"(?:^|[-_])(?:and|category|has|no|tag|with)[-_]")

# Complete headings or labels that introduce boilerplate.
_BOILERPLATE_TITLE = re.compile(
    r"(\d+ |readers?'? )?(comments|replies)( \(\d+\))?:?|1 comment|\d+ responses"
    r"|leave a (comment|reply)|related (articles|posts|stories)|advertisement",
    re.IGNORECASE,
)

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z])")


def is_frame(tag: str, attributes: Attributes, in_article: bool) -> bool:
    """Return whether a block is hidden or boilerplate. A header inside the article is content."""
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article):
        return True
    if not attributes and "-" not in tag:
        return False
    if _is_hidden(attributes) or is_boilerplate_title(attributes.get("aria-label", "")):
        return True
    names = _get_element_names(tag, attributes)
    is_page_header = not in_article and not {"header", "site-header"}.isdisjoint(names)
    return is_page_header or not _BOILERPLATE_WORDS.isdisjoint(_tokenize_names(names))


def is_hidden_or_advert(tag: str, attributes: Attributes) -> bool:
    """Return whether an inline element is hidden or an advert.

    Other boilerplate words are ignored: in a code listing, a span of class `comment` is content.
    """
    if attributes.keys() <= {"href"}:
        return False
    return _is_hidden(attributes) or not _ADVERT_WORDS.isdisjoint(
        _tokenize_names(_get_element_names(tag, attributes))
    )


def is_boilerplate_title(title: str) -> bool:
    """Return whether a heading or label only introduces boilerplate, such as a comment section."""
    return bool(_BOILERPLATE_TITLE.fullmatch(title))


def _is_hidden(attributes: Attributes) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _get_element_names(tag: str, attributes: Attributes) -> list[str]:
    """Return an element's site-defined names. Skips a heading's id, which only repeats its text."""
    keys = ["class", "role", "itemprop", *([] if tag[1:].isdigit() else ["id"])]
    raw_names = " ".join(
        [tag if "-" in tag else "", *(attributes.get(key, "") for key in keys)]
    )
    names = _CAMEL_CASE_BOUNDARY.sub("-", raw_names).lower().split()
    return [name for name in names if not _DESCRIPTIVE_NAME.search(name)]


def _tokenize_names(names: list[str]) -> list[str]:
    """Split names into words. Digits may follow a word (ad2), not precede it (generated id 3ad4f)."""
    return re.findall(r"(?<![a-z0-9])([a-z]+)[0-9]*(?![a-z0-9])", " ".join(names))
