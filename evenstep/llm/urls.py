"""Column expressions for parsing and canonicalizing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_\w+|fbclid|gclid|msclkid|ref)(?:=|\z)"


def _part(url: Column, group_idx: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PARTS_PATTERN, group_idx
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``.

    The result is empty if the URL is null or has no ``://``.
    """
    return ascii_lower(_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return _part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of ``url``, or null if it has no host.

    Removes the scheme, credentials, a leading ``www.``, a default port, a trailing dot or slash, repeated slashes,
    the fragment and tracking parameters. The remaining parameters are sorted.
    """
    host = F.regexp_replace(
        extract_host(url), r"(?s)\A(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )
    path = F.regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.array_sort(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))
