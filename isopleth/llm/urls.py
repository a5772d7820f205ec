"""Column expressions for parsing URLs. Any string is accepted, and null is treated as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    trim,
    when,
)

# Capture groups: host, port, path and query.
_URL_PATTERN = (
    r"(?s)^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?"
    r"([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
)


def extract_host(url: str) -> Column:
    """Return the lowercase host, without user info or port."""
    return _extract_url_part(url, 1)


def url_key(url: str) -> Column:
    """The form by which capture indexes are sorted, as in ``org,example)/page?a=1&b=2``.

    Case, scheme, ``www``, default ports, a final slash, the fragment and the order of the query's
    arguments make no difference.
    """
    host_labels = split(regexp_replace(extract_host(url), r"^www\d*\.", ""), r"\.")
    port = when(
        ~_extract_url_part(url, 2).isin("", "80", "443"), _extract_url_part(url, 2)
    )
    authority = concat_ws(":", array_join(reverse(host_labels), ","), port)
    base_key = concat(
        authority, lit(")/"), regexp_replace(_extract_url_part(url, 3), r"^/|/\z", "")
    )
    query = array_join(
        sort_array(array_remove(split(_extract_url_part(url, 4), "&"), "")), "&"
    )
    return concat_ws("?", base_key, nullif(query, lit("")))


def _extract_url_part(url: str, group: int) -> Column:
    return regexp_extract(lower(trim(coalesce(url, lit("")))), _URL_PATTERN, group)
