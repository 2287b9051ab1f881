"""Build search URLs and extract search terms from request URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match the first q query parameter. Capturing "=" distinguishes an empty term from a missing one.
_SEARCH_PARAMETER = r"\A[^?#]*+\?(?:[^#]*?&)??q(=[^&#]*+)"
_BROKEN_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
_ESCAPED_SURROGATE = r"(?i)%ED(?=%[AB])"


def search_url(host: str, term: Column) -> Column:
    """Build the URL that searches for ``term`` on ``host``."""
    return F.concat(F.lit(f"http://{host}/?q="), F.url_encode(term))


def search_term(url: Column) -> Column:
    """Decode the first ``q`` parameter, or return null if it is missing or has a malformed escape.

    Invalid UTF-8 bytes become U+FFFD. Spark's decoder accepts escapes such as ``%+1`` and replaces
    an encoded surrogate as a whole instead of byte by byte, so both cases are rewritten first to
    get standard decoding behavior.
    """
    encoded = F.regexp_extract(url, _SEARCH_PARAMETER, 1)
    encoded = F.regexp_replace(encoded, _BROKEN_ESCAPE, "%%")
    encoded = F.regexp_replace(encoded, _ESCAPED_SURROGATE, "%FF")
    return F.get(F.split(F.try_url_decode(encoded), "=", 2), 1)
