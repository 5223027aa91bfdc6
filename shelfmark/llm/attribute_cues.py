"""Extract content and boilerplate cues from an HTML element's class, id and other attributes."""

import re
from typing import NamedTuple

# Tokens in class names, ids and roles that indicate main content or boilerplate.
CONTENT_TOKENS = frozenset(
    "article articlebody body content entry main post story text prose".split()
)
ADVERT_TOKENS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
CLUTTER_TOKENS = ADVERT_TOKENS | frozenset(
    """breadcrumb breadcrumbs comment comments contentinfo disqus footer masthead nav navbar
    newsletter replies sidebar signup subscribe topbar widget""".split()
)
# These can indicate either boilerplate or a topic, since sections often use their heading as an id.
TOPIC_TOKENS = frozenset(
    """banner complementary consent cookie cookies copyright discussion foot gdpr header login menu
    modal navigation notice pagination popup recommended related reply responses search share side
    social toolbar""".split()
)

_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HAS_CUE = re.compile("class|id|style", re.IGNORECASE)


class Cues(NamedTuple):
    content: bool
    clutter: bool
    topic_id: bool
    advert: bool
    hidden: bool


def parse_attribute_cues(attributes: str) -> Cues:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    type_tokens = _tokenize(
        " ".join(values.get(name, "") for name in ("class", "role", "itemprop"))
    )
    id_tokens = _tokenize(values.get("id", ""))
    style = values.get("style", "").replace(" ", "")
    return Cues(
        content=bool((type_tokens | id_tokens) & CONTENT_TOKENS),
        clutter=bool(
            (type_tokens | id_tokens) & CLUTTER_TOKENS or type_tokens & TOPIC_TOKENS
        ),
        topic_id=bool(id_tokens & TOPIC_TOKENS),
        advert=bool((type_tokens | id_tokens) & ADVERT_TOKENS),
        hidden="hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in style,
    )


def is_separate_inline(attributes: str) -> bool:
    """Check whether an inline element is an ad or hidden, so may not belong to the nearby text."""
    if not _HAS_CUE.search(attributes):
        return False
    cues = parse_attribute_cues(attributes)
    return cues.advert or cues.hidden


def _tokenize(names: str) -> set[str]:
    return set(map(str.lower, _TOKEN.findall(names)))
