"""Three rules for extracting a domain from a logged URL.

They handle case, ports and escapes differently. All three are kept because stored results depend on each:

=====================  ==========================  ===============================
rule                   used for                    ``http://WWW.A.test:80/`` gives
=====================  ==========================  ===============================
``decoded_domain``     relevance rankings          ``WWW.A.test:80``
``lowercase_domain``   the mart and the reports    ``a.test:80``
``host_domain``        feature vectors             ``a.test``
=====================  ==========================  ===============================
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    try_parse_url,
    try_url_decode,
    when,
)

from clickmill.functions.text import ColumnOrName, as_column, apply_replacements

# Replacements applied to a decoded URL, in order.
URL_REPLACEMENTS = {
    " ": "",
    "\t": "",
    "%3A": ":",
    "%2F": "/",
    "https://": "http://",
    "http://www.": "http://",
}

INVALID_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"

# Captures the third slash-separated segment of a string containing "http://", if that segment has a dot.
DOMAIN_PATTERN = r"(?s)^(?=.*?http://)[^/]*+/[^/]*+/([^/.]*+\.[^/]*+)"

# Matches a simple URL, plain or percent-encoded, whose domain is unchanged by decoding and normalisation.
SIMPLE_URL_PATTERN = (
    r"^https?(?:://|%3A%2F%2F)(?:www\.)?+"
    r"([a-z0-9-]*+\.[a-z0-9.-]*+)"
    r"(?:(?:/|%2F)[^%]*+(?:%[0-9A-Fa-f]{2}[^%]*+)*+)?\z"
)


def _extract_first_group(text: ColumnOrName, pattern: str) -> Column:
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def decode_url(url: ColumnOrName) -> Column:
    """Form-decode a URL once, replacing invalid UTF-8. Return null if a ``%`` is not followed by two hex digits."""
    url = as_column(url)
    return when(~url.rlike(INVALID_ESCAPE_PATTERN), try_url_decode(url))


def normalize_url(decoded_url: ColumnOrName, lowercase: bool = False) -> Column:
    """Remove spaces and tabs, decode double-encoded ``:`` and ``/``, and normalise the scheme and ``www.`` prefix."""
    return apply_replacements(
        lower(decoded_url) if lowercase else decoded_url, URL_REPLACEMENTS
    )


def url_domain(normalized_url: ColumnOrName) -> Column:
    """Extract the segment between the second and third slashes of an HTTP URL, if it contains a dot."""
    return _extract_first_group(normalized_url, DOMAIN_PATTERN)


def decoded_domain(url: ColumnOrName, lowercase: bool = False) -> Column:
    """Extract the domain from the decoded and normalised URL.

    A single-regex fast path handles nearly all logged URLs; only the rest need full decoding and normalisation.
    """
    return coalesce(
        _extract_first_group(url, SIMPLE_URL_PATTERN),
        url_domain(normalize_url(decode_url(url), lowercase)),
    )


def lowercase_domain(url: ColumnOrName) -> Column:
    """Extract the domain like ``decoded_domain``, lowercasing the URL immediately after decoding."""
    return decoded_domain(url, lowercase=True)


def url_host(url: ColumnOrName) -> Column:
    """Return the lowercase host, or null for an invalid URI."""
    return lower(try_parse_url(url, lit("HOST")))


def strip_www(host: ColumnOrName, leading_only: bool = False) -> Column:
    """Remove every ``www`` and the character after it, or only a leading ``www.`` if ``leading_only`` is set."""
    return regexp_replace(host, r"^www\." if leading_only else "www.", "")


def host_domain(url: ColumnOrName, leading_only: bool = False) -> Column:
    """Extract the host from the undecoded URL and strip ``www``."""
    return strip_www(url_host(url), leading_only)
