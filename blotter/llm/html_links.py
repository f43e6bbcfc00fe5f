"""Extract the URL aliases that an HTML page declares for itself."""

import html
import re
from urllib.parse import urljoin

# Match comments and scripts so that any tags inside them are skipped.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<script\b.*?(?:</script|\Z)|<(base|link|meta)\s([^>]*)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_REFRESH = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def declared_aliases(url: str, markup: str) -> list[str]:
    """Return the absolute URLs of canonical links and meta refreshes, skipping malformed ones."""
    base_hrefs, targets = [], []
    for tag, raw_attributes in _MARKUP.findall(markup):
        attributes = {
            name.lower(): html.unescape("".join(value_groups)).strip()
            for name, *value_groups in reversed(_ATTRIBUTE.findall(raw_attributes))
        }
        tag, href = tag.lower(), attributes.get("href")
        if tag == "base" and href:
            base_hrefs.append(href)
        elif (
            tag == "link"
            and href
            and "canonical" in attributes.get("rel", "").lower().split()
        ):
            targets.append(href)
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            if refresh_match := _REFRESH.match(attributes.get("content", "")):
                targets.append(refresh_match[1].strip())
    base_url = (_resolve_url(url, base_hrefs[0]) if base_hrefs else None) or url
    return [alias for target in targets if (alias := _resolve_url(base_url, target))]


def _resolve_url(base_url: str, target: str) -> str | None:
    try:
        return urljoin(base_url, target)
    except ValueError:
        return None
