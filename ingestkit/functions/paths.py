"""File-path handling between scanned rows and manifest names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def relative_name(uri: Column, prefix: str) -> Column:
    """The part of ``uri`` after a literal leading ``prefix``, percent-decoded.

    ``%20`` becomes a space and ``%2B`` a plus; a literal ``+`` stays a plus
    (it is escaped before decoding). NULL when ``uri`` does not start with
    ``prefix``. The prefix is compared as text, never as a pattern.
    """
    rest = F.substring(uri, len(prefix) + 1, 1 << 30)
    decoded = F.try_url_decode(F.replace(rest, F.lit("+"), F.lit("%2B")))
    return F.when(uri.startswith(prefix), decoded)


def feed_file_path(uri: Column, scheme: str = "file:") -> Column:
    """A feed row's file path: the URI without its leading scheme, ``%20`` read as a space."""
    rest = F.when(uri.startswith(scheme), F.substring(uri, len(scheme) + 1, 1 << 30)).otherwise(uri)
    return F.replace(rest, F.lit("%20"), F.lit(" "))
