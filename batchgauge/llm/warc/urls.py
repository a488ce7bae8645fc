"""URL sanitization and canonical sort keys for web archives."""

from __future__ import annotations

import re
import string
from urllib.parse import quote

_URL_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*)://)?(?:[^/?#@]*@)?(?P<host>[^/?#]*?)(?::(?P<port>[0-9]*))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def sanitize_url(url: str | None) -> str:
    """Percent-encode a URL to visible ASCII so it cannot break a header line. A missing URL becomes `about:blank`."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def url_key(url: str | None) -> str:
    """The form under which captures of one resource sort together, such as `com,example)/a?x=1&y=2`.

    The host is reversed and the parameters are sorted. Case, scheme, user, `www`, a default port, a closing slash and
    the fragment make no difference.
    """
    scheme, host, port, path, query = _URL_PATTERN.fullmatch(
        sanitize_url(url).lower()
    ).groups("")
    host = re.sub(r"^www[0-9]*\.", "", host.strip("."))
    authority = ",".join(reversed(host.split("."))) + (
        f":{port}" if port and port != _DEFAULT_PORTS.get(scheme) else ""
    )
    sorted_query = "&".join(sorted(filter(None, query.split("&"))))
    return f"{authority}){path.rstrip('/') or '/'}" + (
        f"?{sorted_query}" if sorted_query else ""
    )
